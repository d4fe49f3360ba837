"""The warehouse directory, which holds the output of every job.

tables/<table>.parquet  merged tables
work/<table>            each table's staging area and the partitions replaced by merges
logs/<log>/run=...      rejected files, quarantined lines, ledgers, forecast histories
derived/<name>          tables that are rebuilt from others
extracts/<name>         published CSV
streams/<job>           streaming checkpoints; keep these together with their tables
cycles/<run>/<job>      completion markers for the jobs in a cycle
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseline import files
from caseline.model import STORED_TABLES, TableSpec
from caseline.session import new_working_folder
from caseline.sinks.run_log import RunLog
from caseline.sinks.table import StoredTable
from caseline.sources.tables import has_table, read_table, table_path


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``folder``.

    Tables are initialized from ``<table>.parquet`` in ``snapshot_dir``, which is never modified.
    Tables without a snapshot start empty. New hash-partitioned tables are created with
    ``buckets`` partitions.
    """

    spark: SparkSession
    folder: str
    snapshot_dir: str | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.snapshot_dir and not files.exists(self.spark, self.snapshot_dir):
            raise FileNotFoundError(f"There is no snapshot folder {self.snapshot_dir}.")

    @classmethod
    def fresh(cls, spark: SparkSession, snapshot_dir: str | None = None) -> Warehouse:
        """Create a new warehouse in the session's shared working directory."""
        return cls(spark, new_working_folder(spark, "warehouse"), snapshot_dir)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for ``spec``, initialized from its snapshot if one exists."""
        snapshot_df = None
        if self.snapshot_dir and has_table(self.spark, self.snapshot_dir, spec):
            snapshot_df = read_table(self.spark, self.snapshot_dir, spec)
        table_dir = table_path(self.path("tables"), spec)
        work_dir = self.path("work", spec.name)
        return StoredTable(
            self.spark, spec, table_dir, work_dir, snapshot_df, self.buckets
        )

    def read_tables(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read the current contents of the given tables, keyed by spec."""
        return {spec: self.table(spec).read() for spec in specs}

    def create_views(self) -> None:
        """Register each of the six stored tables as a temporary view with the same name."""
        for spec, df in self.read_tables(STORED_TABLES).items():
            df.createOrReplaceTempView(spec.name)

    def log(self, name: str) -> RunLog:
        """Return the named log, which has one partition per run."""
        return RunLog(self.spark, self.path("logs", name))

    def rebuild(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a derived table and read it back."""
        output_dir = self.path("derived", name)
        files.claim_output_dir(self.spark, output_dir)
        df.write.parquet(output_dir, mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(output_dir)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.folder, *parts))
