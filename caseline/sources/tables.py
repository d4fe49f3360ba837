"""Read Parquet tables from a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from caseline import files
from caseline.functions.names import STANDARD_RULES, NameRule
from caseline.model import NAME_RULES, TableSpec

MAX_NAME_RULES = 1000

# Repartition scans with at most this many splits per core before parsing. Tables that store whole
# files use a higher threshold: their row groups are so large that most splits may be empty.
_REPARTITION_SPLITS_PER_CORE = 0.5
_REPARTITION_BODY_SPLITS_PER_CORE = 4


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{spec.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, spec))


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table, dropping any extra columns added by partition discovery."""
    df = spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))
    return df.selectExpr(*spec.columns)


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read the given tables, keyed by spec."""
    return {spec: read_table(spark, data_dir, spec) for spec in specs}


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if parsing it would leave most of them idle.

    Parsing costs far more than the compressed size suggests. Large scans are not shuffled.
    """
    return _repartition_if_needed(df, _REPARTITION_SPLITS_PER_CORE)


def read_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a landed feed, repartitioning it for parsing if needed."""
    threshold = (
        _REPARTITION_BODY_SPLITS_PER_CORE
        if "body" in spec.columns
        else _REPARTITION_SPLITS_PER_CORE
    )
    return _repartition_if_needed(read_table(spark, data_dir, spec), threshold)


def _repartition_if_needed(df: DataFrame, splits_per_core: float) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(max(cores, splits)) if splits <= splits_per_core * cores else df
    )


def read_name_rules(
    spark: SparkSession, data_dir: str, max_rules: int = MAX_NAME_RULES
) -> list[NameRule]:
    """Read the name rules table, falling back to the standard rules if it is missing.

    Each rule set compiles to one CASE expression that is evaluated for every name, so a table
    with more than ``max_rules`` rows raises ValueError.
    """
    if not has_table(spark, data_dir, NAME_RULES):
        return list(STANDARD_RULES)
    rules = read_table(spark, data_dir, NAME_RULES).take(max_rules + 1)
    if len(rules) > max_rules:
        raise ValueError(f"{NAME_RULES.name} may hold at most {max_rules} rules.")
    return [NameRule(*rule) for rule in rules]
