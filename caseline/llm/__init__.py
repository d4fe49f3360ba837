"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns one row per input row and keeps all input columns, overwriting any that share a
name with an output column. Null text is treated as empty, and empty input produces empty output.
"""
