"""A partitioned Parquet table that supports batch upserts.

The table is plain Parquet that any engine can read. Its directory is self-contained, so a table
restored without its working directory is still usable. The working directory contains:

    staging/            the latest batch
    writes/<id>/new     a write's partitions, until they are moved into the table
    writes/<id>/old     the replaced partitions; never read or cleaned up
    _state              the ID of the write being committed, if any

Replacing several partitions is not atomic, so they are written in full before being moved into
place. A writer that finds an interrupted commit completes it before doing anything else.
Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseline import files
from caseline.model import TableSpec
from caseline.operators.merge import apply_changes, find_changed_rows, upsert
from caseline.session import cached, exceeds_broadcast_limit, create_empty_df

_COMMITTED = "settled"


class IncompleteWriteError(RuntimeError):
    """Raised when a table is being rewritten, or its writer was interrupted and not rerun."""


def overwrite_partitions(df: DataFrame, output_dir: str, column: str) -> None:
    """Overwrite the partitions present in ``df`` and leave all others untouched.

    Rebalancing writes one file per small partition and splits skewed ones across tasks.
    """
    files.claim_output_dir(df.sparkSession, output_dir)
    writer = df.hint("rebalance", column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).mode("overwrite").parquet(output_dir)


@dataclass(frozen=True)
class StoredTable:
    """A table stored in ``folder``. Before the first write, reads return ``initial``, if set.

    A hash-partitioned table has ``buckets`` partitions, defaulting to the number of shuffle
    partitions. The bucket count is persisted on the first write and is fixed from then on.
    """

    spark: SparkSession
    spec: TableSpec
    folder: str
    work_folder: str
    initial: DataFrame | None = None
    buckets: int | None = None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Raise if a write is incomplete."""
        if self._open_write():
            raise IncompleteWriteError(
                f"A write to {self.folder} is unfinished; run its job again."
            )
        if not self._exists():
            return (
                create_empty_df(self.spark, self.spec.schema)
                if self.initial is None
                else self.initial
            )
        column = self.spec.partitioning.column
        reader = self.spark.read.schema(self.spec.schema)
        if partitions is None:
            return reader.parquet(self.folder).select(*self.spec.columns)
        # Pass explicit paths so that Spark does not list the files of all other partitions.
        existing_partitions = sorted(set(partitions).intersection(self._partitions()))
        paths = [
            f"{self.folder}/{column}={partition}" for partition in existing_partitions
        ]
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.spec.schema)
        )

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Overwrite the staging table with a batch and read it back."""
        staging_dir = f"{self.work_folder}/staging"
        batch_df.selectExpr(*self.spec.columns).write.mode("overwrite").parquet(
            staging_dir
        )
        return self.spark.read.schema(self.spec.schema).parquet(staging_dir)

    def upsert(self, batch_df: DataFrame) -> None:
        """Merge a staged or cached batch with unique keys into the table.

        Feeds resend their history with every publication, and most polls contain no changes, so
        the batch is compared with the table once and only changed partitions are rewritten.
        """
        self.recover()
        is_large = exceeds_broadcast_limit(batch_df)
        if not self._exists():
            self.replace_partitions(
                upsert(self.read(), batch_df, self.spec, large=is_large)
            )
            return
        target_df = self.read(self._partitions_of(batch_df))
        with cached(
            find_changed_rows(target_df, batch_df, self.spec, large=is_large)
        ) as changes_df:
            hinted_df = (
                changes_df.hint("merge")
                if is_large and exceeds_broadcast_limit(changes_df)
                else changes_df
            )
            self.rewrite(
                changes_df,
                lambda stored_df: apply_changes(stored_df, hinted_df, self.spec),
            )

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> list[str] | None:
        """Rewrite the partitions present in ``affected_df``, applying ``transform`` to their rows.

        Return the partition values, or None for the first write, which covers the whole table.
        """
        self.recover()
        partitions = self._partitions_of(affected_df) if self._exists() else None
        if partitions != []:
            self.replace_partitions(transform(self.read(partitions)), partitions or ())
        return partitions

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        self.replace_partitions(df, self._partitions())

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partitions_to_clear``."""
        self.recover()
        files.claim_output_dir(self.spark, self.folder)
        write_id = uuid.uuid4().hex
        column = self.spec.partitioning.column
        new_dir = f"{self.work_folder}/writes/{write_id}/new"
        output_df = df.selectExpr(
            *self.spec.columns, f"{self._placement()} AS {column}"
        )
        output_df.hint("rebalance", column).write.partitionBy(column).parquet(new_dir)
        for partition in set(partitions_to_clear).difference(self._partitions(new_dir)):
            files.write_text(self.spark, f"{new_dir}/{column}={partition}/_empty", "")
        files.write_text(self.spark, f"{new_dir}/_buckets", f"{self._bucket_count()}")
        files.write_text(self.spark, f"{self.work_folder}/_state", write_id)
        self.recover()

    def recover(self) -> None:
        """Commit any pending write by moving its remaining partitions into the table."""
        write_dir = self._open_write()
        if not write_dir:
            return
        spark, table_dir = self.spark, self.folder
        if not files.exists(spark, write_dir):
            raise IncompleteWriteError(
                f"{table_dir} is half written, and {write_dir} is lost."
            )
        pending_paths = files.glob(spark, f"{write_dir}/new/{{*=*,_buckets}}")
        names = list(map(posixpath.basename, pending_paths))
        # Move all old files out before moving new ones in, so that a retry cannot mix them up.
        if not files.exists(spark, f"{write_dir}/_vacated"):
            files.move_all(
                spark,
                {f"{table_dir}/{name}": f"{write_dir}/old/{name}" for name in names},
            )
            files.write_text(spark, f"{write_dir}/_vacated", "")
        files.move_all(
            spark, {f"{write_dir}/new/{name}": f"{table_dir}/{name}" for name in names}
        )
        files.write_text(spark, f"{self.work_folder}/_state", _COMMITTED)

    def _exists(self) -> bool:
        return files.exists(self.spark, self.folder)

    def _open_write(self) -> str | None:
        state = files.read_text(self.spark, f"{self.work_folder}/_state")
        return (
            f"{self.work_folder}/writes/{state}"
            if state and state != _COMMITTED
            else None
        )

    def _partitions(self, base_dir: str | None = None) -> list[str]:
        """List the partition values. Raise on any other layout, whose data would be missed."""
        prefix = f"{self.spec.partitioning.column}="
        entries = files.glob(self.spark, f"{base_dir or self.folder}/[^_.]*")
        names = list(map(posixpath.basename, entries))
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.folder} is not laid out as {prefix}...; "
                "use its parent folder as the snapshot of a new warehouse."
            )
        return [name.removeprefix(prefix) for name in names]

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return df.selectExpr(f"collect_set(string({self._placement()}))").first()[0]

    def _placement(self) -> str:
        return self.spec.partitioning.expression.format(buckets=self._bucket_count())

    def _bucket_count(self) -> int:
        stored_count = files.read_text(self.spark, f"{self.folder}/_buckets")
        return int(
            stored_count
            or self.buckets
            or self.spark.conf.get("spark.sql.shuffle.partitions")
        )
