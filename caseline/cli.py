"""Command-line interface: ``python -m caseline <command>``. Each command runs once and exits."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseline.model import STORED_SERIES, STORED_TABLES
from caseline.operators.snapshots import FIRST_REPORT_DAY
from caseline.plans import dashboards
from caseline.plans.backfill import resume_backfill
from caseline.plans.cycle import JOBS, PipelineRun
from caseline.plans.database_sync import mirror_table, sync_area_totals
from caseline.plans.extracts import publish_wide_series
from caseline.plans.loads import backfill_daily_reports
from caseline.plans.report_tables import repair_in_place
from caseline.plans.republish import republish_changed_days
from caseline.queries import (
    feeds,
    forecasts,
    loads,
    names,
    publishing,
    quality,
    revisions,
    series,
    streams,
)
from caseline.session import build_session
from caseline.sinks.database import Database
from caseline.sinks.warehouse import Warehouse
from caseline.sources.geojson import AREA_FEEDS
from caseline.sources.landing import Landing
from caseline.streaming import downloads, reports
from caseline.streaming.forecasts import ForecastStream
from caseline.streaming.publication import stream_and_publish

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loads,
        streams,
        feeds,
        names,
        quality,
        revisions,
        series,
        forecasts,
        publishing,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    job.name: job
    for job in (
        reports.ReportStream,
        reports.CountryTotalStream,
        reports.LatestStatusStream,
        reports.ArrivalMonitor,
        downloads.WideSeriesStream,
        downloads.CumulativeCountStream,
        downloads.AreaSnapshotStream,
        downloads.NowcastStream,
        downloads.DistinctFetchStream,
        ForecastStream,
    )
}
_AREA_FEEDS = {feed.name: feed for feed in AREA_FEEDS}
_TABLES = {spec.name: spec for spec in STORED_TABLES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result, or write all rows to ``--output``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseline").setLevel(logging.INFO)
    result = options.run(spark or build_session(), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _open_storage(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Landing, Warehouse]:
    source = Landing(
        spark, options.landing, multiline_reports=options.multiline_reports
    )
    return source, Warehouse(
        spark, options.warehouse, options.snapshot, options.buckets
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run all loads, the forecast and the extracts, or one of these jobs."""
    source, target = _open_storage(spark, options)
    pipeline = PipelineRun(
        replace(source, fetched_since=options.fetched_since),
        target,
        run_time=options.run_time or datetime.now().replace(microsecond=0),
        report_day=options.report_day,
        counts_day=options.counts_day,
        strict=options.strict,
        only_new=options.fetched_since is None,
    )
    return pipeline.run(options.job)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the unbroken history of daily reports."""
    if options.ledger:
        return resume_backfill(
            *_open_storage(spark, options), start_day=options.start_day
        )
    return backfill_daily_reports(
        *_open_storage(spark, options), options.start_day
    ).table


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Follow a feed with a streaming job, which also keeps the feed's stored table current."""
    source, target = _open_storage(spark, options)
    job = STREAMS[options.job](target, source.rules, update_stored=True)
    job.start(source, options.interval, options.files_per_batch).awaitTermination()
    return job.result()


def _stream_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream all new polls into the stored tables, then run the forecast and the extracts."""
    run_time = options.run_time or datetime.now().replace(microsecond=0)
    return stream_and_publish(*_open_storage(spark, options), run_time)


def _database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the state or county feed, or any stored table, into a SQL database."""
    database = Database(spark, **json.loads(options.connection.read_text()))
    source, target = _open_storage(spark, options)
    if options.name in _TABLES:
        return mirror_table(target, database, _TABLES[options.name])
    return sync_area_totals(source, target, database, _AREA_FEEDS[options.name])


def _republish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the county feed and republish the days that it changed."""
    return republish_changed_days(*_open_storage(spark, options))


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite the stored reports with one row per key under the current name rules."""
    source, target = _open_storage(spark, options)
    return repair_in_place(target, source.rules)


def _export_wide(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the stored time series with one column per day."""
    _, target = _open_storage(spark, options)
    return publish_wide_series(
        target.table(STORED_SERIES).read(), target.path("extracts")
    )


def _dashboards(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard data sets."""
    _, target = _open_storage(spark, options)
    return dashboards.build_dashboards(target.read_tables(dashboards.LEVELS), target)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return QUERIES[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseline")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, writes: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        if writes:
            sub.add_argument(
                "--landing", required=True, help="the folder in which the feeds land"
            )
            sub.add_argument(
                "--warehouse", required=True, help="the folder that the jobs write to"
            )
            sub.add_argument(
                "--snapshot", help="a folder of stored tables to start from"
            )
            sub.add_argument(
                "--buckets", type=int, help="folders of new hash-partitioned tables"
            )
            sub.add_argument(
                "--multiline-reports",
                action="store_true",
                help="report cells hold line breaks",
            )
        return sub

    sync = add_command("sync", _sync)
    sync.add_argument("--job", choices=JOBS)
    sync.add_argument(
        "--run-time", type=datetime.fromisoformat, help="repeat it to resume a run"
    )
    sync.add_argument("--report-day", type=date.fromisoformat)
    sync.add_argument("--counts-day", type=date.fromisoformat)
    sync.add_argument(
        "--fetched-since",
        type=datetime.fromisoformat,
        help="read the downloads from this time on, instead of the new ones",
    )
    sync.add_argument(
        "--strict", action="store_true", help="stop on repeated lines or stored keys"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "--start-day", type=date.fromisoformat, default=FIRST_REPORT_DAY
    )
    backfill.add_argument(
        "--ledger", action="store_true", help="resume into a table of its own"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep polling, for example every '30 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command("stream-sync", _stream_sync).add_argument(
        "--run-time", type=datetime.fromisoformat
    )

    database = add_command("database", _database)
    database.add_argument("name", choices=[*_AREA_FEEDS, *_TABLES])
    database.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="a JSON file with 'url' and 'properties'",
    )

    add_command("repair", _repair)
    add_command("republish", _republish)
    add_command("export-wide", _export_wide)
    add_command("dashboards", _dashboards)

    query = add_command("query", _query, writes=False)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--data", required=True, help="the folder that holds the tables")
    return parser
