"""Load jobs: each reads one feed from a landing folder and upserts it into a warehouse table.

Every load validates its batch, overwrites the table's staging area, logs rejected records, merges
the batch and returns the updated table. Loads are idempotent: rerunning one, even after a partial
failure, produces the same table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseline.model import (
    COUNT_WORKBOOKS,
    FEATURE_FILES,
    FETCH_ORDER,
    NOWCAST_WORKBOOKS,
    STORED_NOWCASTS,
    STORED_REPORTS,
    STORED_SERIES,
    STORED_TOTALS,
    WIDE_FILES,
    TableSpec,
)
from caseline.operators import reports, snapshots, wide_sets
from caseline.operators.gates import require_valid_keys
from caseline.operators.merge import get_latest_per_key
from caseline.operators.series import with_running_totals
from caseline.session import cached, run_concurrently
from caseline.sinks.warehouse import Warehouse
from caseline.sources.geojson import AreaFeed, judge_area_files
from caseline.sources.landing import Landing
from caseline.sources.tables import repartition_for_parsing
from caseline.sources.verdicts import get_accepted_rows, get_rejected_files
from caseline.sources.workbooks import judge_count_workbooks, judge_nowcast_workbooks

logger = logging.getLogger(__name__)


class BackfillResult(NamedTuple):
    """The backfilled table and the first day with no report, where the backfill stopped."""

    table: DataFrame
    first_missing_day: date


def load_batch(
    target: Warehouse,
    spec: TableSpec,
    batch: DataFrame,
    run: str,
    set_aside: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate, stage and upsert a batch. Log the ``set_aside`` rows to ``<table>_<kind>``."""
    table = target.table(spec)
    log_writers = [
        partial(target.log(f"{spec.name}_{kind}").write, run, rejected_df)
        for kind, rejected_df in set_aside.items()
    ]
    with cached(batch.select(*spec.columns)) as rows:
        require_valid_keys(rows, spec)
        run_concurrently(
            target.spark, lambda: table.upsert(table.stage(rows)), *log_writers
        )
    return table.read()


def load_daily_report(
    source: Landing, target: Warehouse, run_day: date, *, strict: bool = False
) -> DataFrame:
    """Load the latest report, if any, from the run day or the nine days before it.

    Each line is dated by its own update time, so a stale line updates an earlier day. With
    ``strict``, the load fails on duplicate lines or duplicate keys in the target table.
    """
    recent_dates = source.report_days(
        snapshots.get_earliest_fallback_date(run_day), run_day
    )
    report_date = snapshots.get_latest_report_date(recent_dates)
    if report_date is None:
        logger.warning("There is no daily report recent enough for %s.", run_day)
        report_date = run_day
    lines_df = source.report_lines(report_date, report_date)
    if strict:
        _validate_input(lines_df, target)
    with reports.cache_validated_lines(lines_df, source.rules) as validated_df:
        quarantine = {"quarantine": reports.get_quarantined_lines(validated_df)}
        batch = reports.aggregate_report_versions(validated_df)
        return load_batch(target, STORED_REPORTS, batch, f"{report_date}", quarantine)


def backfill_daily_reports(
    source: Landing,
    target: Warehouse,
    start_day: date = snapshots.FIRST_REPORT_DAY,
    *,
    strict: bool = False,
) -> BackfillResult:
    """Load all reports from ``start_day`` up to the first missing day in a single merge."""
    missing_day = snapshots.find_first_missing_day(
        source.report_days(start_day), start_day
    )
    logger.info(
        "The backfill from %s stops at %s, which has no report.", start_day, missing_day
    )
    lines_df = repartition_for_parsing(
        source.report_lines(start_day, missing_day - timedelta(days=1))
    )
    if strict:
        _validate_input(lines_df, target)
    with reports.cache_validated_lines(lines_df, source.rules) as validated_df:
        quarantine = {"quarantine": reports.get_quarantined_lines(validated_df)}
        versions_df = reports.aggregate_report_versions(validated_df)
        batch = reports.get_latest_counts(versions_df)
        table = load_batch(
            target, STORED_REPORTS, batch, f"backfill-{start_day}", quarantine
        )
    return BackfillResult(table, missing_day)


def _validate_input(lines_df: DataFrame, target: Warehouse) -> None:
    reports.require_distinct_lines(lines_df)
    _validate_table(target, STORED_REPORTS)


def _validate_table(target: Warehouse, spec: TableSpec) -> None:
    table = target.table(spec)
    table.recover()
    require_valid_keys(table.read(), spec)


def load_wide_series(
    source: Landing, target: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Load every complete set of wide files. Coordinates are set on insert and never updated.

    With ``strict``, the load fails on duplicate keys in the target table.
    """
    if strict:
        _validate_table(target, STORED_SERIES)
    with wide_sets.judged_once(source.feed(WIDE_FILES)) as validated_sets:
        lines_df = wide_sets.harmonized_lines(validated_sets, source.rules)
        rejected_by_kind = {
            "refused": wide_sets.refused_sets(validated_sets),
            "quarantine": wide_sets.lines_without_country(lines_df),
        }
        batch = wide_sets.series_batch(lines_df)
        return load_batch(target, STORED_SERIES, batch, source.scope, rejected_by_kind)


def load_cumulative_counts(
    source: Landing, target: Warehouse, run_day: date
) -> DataFrame:
    """Load the running totals of the daily-count workbooks published on the run day."""
    workbooks_df = source.feed(COUNT_WORKBOOKS).filter(col("published_on") == run_day)
    with cached(judge_count_workbooks(workbooks_df)) as validated_df:
        totals_df = with_running_totals(
            get_accepted_rows(validated_df), carry_over_empty=False
        )
        return _load_versions(
            target, STORED_TOTALS, totals_df, validated_df, f"{run_day}"
        )


def load_area_snapshots(
    source: Landing, target: Warehouse, feed: AreaFeed
) -> DataFrame:
    """Load state or county totals, keeping the most recently fetched record per area and day."""
    with cached(
        judge_area_files(source.feed(FEATURE_FILES), feed, source.rules)
    ) as validated_df:
        return _load_versions(
            target,
            feed.table,
            get_accepted_rows(validated_df),
            validated_df,
            source.scope,
        )


def load_nowcasts(source: Landing, target: Warehouse) -> DataFrame:
    """Load published nowcast estimates; each version overwrites the days it covers."""
    with cached(
        judge_nowcast_workbooks(source.feed(NOWCAST_WORKBOOKS))
    ) as validated_df:
        return _load_versions(
            target,
            STORED_NOWCASTS,
            get_accepted_rows(validated_df),
            validated_df,
            source.scope,
        )


def _load_versions(
    target: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    validated_df: DataFrame,
    run: str,
) -> DataFrame:
    batch = get_latest_per_key(
        rows.select(*spec.columns, *FETCH_ORDER), spec.key, FETCH_ORDER
    )
    return load_batch(
        target, spec, batch, run, {"refused": get_rejected_files(validated_df)}
    )
