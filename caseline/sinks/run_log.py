"""Tables partitioned by run, used for forecast histories, ledgers and quarantined records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseline import files
from caseline.session import create_empty_df

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class RunLog:
    """A Parquet log with one ``run=<run_id>`` partition per run. Incomplete writes are ignored."""

    spark: SparkSession
    folder: str

    def has(self, run_id: str) -> bool:
        """Return whether a run was written completely."""
        return files.exists(self.spark, f"{self.folder}/run={run_id}/{_SUCCESS_MARKER}")

    def runs(self) -> list[str]:
        """List the IDs of all completed runs."""
        markers = files.glob(self.spark, f"{self.folder}/run=*/{_SUCCESS_MARKER}")
        return [marker.split("/")[-2].removeprefix("run=") for marker in markers]

    def write(self, run_id: str, df: DataFrame) -> None:
        """Overwrite only this run's partition, so that reruns are idempotent."""
        writer = df.hint("rebalance").write.mode("overwrite")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.folder}/run={run_id}")

    def read(self, schema: str | None = None, run_id: str | None = None) -> DataFrame:
        """Read one or all completed runs. ``schema`` is required if there may be none to read."""
        completed_runs = (
            self.runs() if run_id is None else list(filter(self.has, [run_id]))
        )
        if schema and not completed_runs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.folder}/run={run}" for run in completed_runs))
