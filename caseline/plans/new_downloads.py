"""Incremental loading, so that a load's cost scales with new data rather than the full archive."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import functions as F

from caseline.model import FETCH_ORDER, TableSpec
from caseline.session import materialize
from caseline.sinks.warehouse import Warehouse
from caseline.sources.landing import Landing
from caseline.sources.tables import has_table

logger = logging.getLogger(__name__)

LoadFunction = Callable[[Landing, Warehouse], object]


def load_new_downloads(
    source: Landing,
    target: Warehouse,
    feed: TableSpec,
    table: TableSpec,
    load_fn: LoadFunction,
) -> None:
    """Load a feed into a table with ``load_fn``, starting at the earliest unprocessed download.

    The ``<table>_downloads`` log tracks processed downloads, so new ones are found without reading
    file contents. A late-arriving file is loaded together with all files fetched after it, so it
    cannot overwrite newer values. The log is written last so that an interrupted run is
    reprocessed, and it is ignored if the target table does not exist.
    """
    target.table(table).recover()
    download_log = target.log(f"{table.name}_downloads")
    unprocessed_df = source.feed(feed).select(*FETCH_ORDER)
    table_exists = has_table(target.spark, target.path("tables"), table)
    if table_exists:
        schema = ", ".join(f"{column} {feed.types[column]}" for column in FETCH_ORDER)
        unprocessed_df = unprocessed_df.join(
            download_log.read(schema), list(FETCH_ORDER), "left_anti"
        )
    # Materialize first, so files added or replaced during the load are not logged as processed.
    unprocessed_df = materialize(unprocessed_df, "new-downloads")
    min_fetched_at = unprocessed_df.agg(F.min("fetched_at")).first()[0]
    if table_exists and min_fetched_at is None:
        logger.info("Nothing new has landed for %s.", table.name)
        return
    load_fn(replace(source, fetched_since=min_fetched_at), target)
    download_log.write(f"{len(download_log.runs()) + 1:06d}", unprocessed_df)
