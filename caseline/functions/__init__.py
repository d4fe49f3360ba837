"""Scalar expressions for cell parsing, dates and name normalization.

Large expressions are built as SQL strings. These can be used inside SQL lambdas and need a single
JVM call, whereas an equivalent Column tree needs hundreds for every micro-batch.
"""
