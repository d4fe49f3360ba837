"""Entry points for all jobs and reports: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the landed feeds, the lookup tables and a snapshot of the stored tables, each
as ``<name>.parquet``. It is treated as read-only; queries that write use a new warehouse under
``spark.checkpoint.dir``. Run days and similar settings are keyword arguments.

Queries that can be expressed in SQL have an accompanying ``*_SQL`` constant with a DuckDB
reference implementation, and the tests compare the two results.
"""
