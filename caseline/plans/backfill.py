"""A resumable backfill that stops at the first missing report and tracks progress in a ledger."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from caseline.functions.literals import literal
from caseline.model import STORED_REPORTS
from caseline.operators import reports
from caseline.operators.snapshots import (
    FIRST_REPORT_DAY,
    find_first_missing_day,
    get_latest_report_date,
)
from caseline.plans.loads import load_batch
from caseline.session import cached
from caseline.sinks.warehouse import Warehouse
from caseline.sources.landing import Landing
from caseline.sources.tables import repartition_for_parsing

logger = logging.getLogger(__name__)

# ``first_report`` records the report that inserted each key. Ledger counts are derived from it,
# so they are unaffected if a run fails between writing the table and writing the ledger.
BACKFILLED_REPORTS = replace(
    STORED_REPORTS,
    name="backfilled_reports",
    schema=f"{STORED_REPORTS.schema}, first_report date",
    insert_only=("first_report",),
)
LEDGER = "backfill_ledger"
LEDGER_SCHEMA = (
    "report_date date, run_no int, line_count bigint, dropped bigint, inserted bigint, "
    "updated bigint"
)


def resume_backfill(
    source: Landing,
    target: Warehouse,
    as_of: datetime | None = None,
    start_day: date = FIRST_REPORT_DAY,
) -> DataFrame:
    """Load the consecutive reports after the last ledger entry and return the ledger.

    If ``as_of`` is set, only reports whose lines all arrived before that time count as available.
    """
    ledger = target.log(LEDGER)
    run_no = len(ledger.runs()) + 1
    last_day = get_latest_report_date(ledger.read(LEDGER_SCHEMA))
    next_day = last_day + timedelta(days=1) if last_day else start_day

    lines = source.report_lines(next_day)
    stats = lines.groupBy("report_date").agg(
        count("*").alias("line_count"), F.max("arrived_at").alias("complete_at")
    )
    available_reports = (
        stats.filter(f"complete_at < {literal(as_of)}") if as_of else stats
    )
    first_missing_day = find_first_missing_day(available_reports, next_day)
    logger.info(
        "The backfill resumes at %s and stops at %s.", next_day, first_missing_day
    )

    in_range = col("report_date") < first_missing_day
    with (
        reports.cache_validated_lines(
            repartition_for_parsing(lines.filter(in_range)), source.rules
        ) as validated,
        cached(reports.aggregate_report_versions(validated)) as versions,
    ):
        batch = versions.groupBy(*STORED_REPORTS.key).agg(
            *(
                max_by(column, "report_date").alias(column)
                for column in STORED_REPORTS.values
            ),
            F.min("report_date").alias("first_report"),
        )
        quarantine = {"quarantine": reports.get_quarantined_lines(validated)}
        table = load_batch(target, BACKFILLED_REPORTS, batch, f"{run_no}", quarantine)
        new_keys = table.filter(col("first_report") >= next_day)
        ledger.write(
            f"{run_no}",
            _build_ledger_entries(stats.filter(in_range), versions, new_keys, run_no),
        )
    return ledger.read(LEDGER_SCHEMA)


def _build_ledger_entries(
    stats: DataFrame, versions: DataFrame, new_keys: DataFrame, run_no: int
) -> DataFrame:
    valid_counts = versions.groupBy("report_date").agg(
        F.sum("line_count").alias("kept"), count("*").alias("keys")
    )
    insert_counts = new_keys.groupBy(col("first_report").alias("report_date")).agg(
        count("*").alias("inserted")
    )
    counts = stats.join(valid_counts, "report_date", "left").join(
        insert_counts, "report_date", "left"
    )
    return counts.fillna(0).selectExpr(
        "report_date",
        f"{run_no} AS run_no",
        "line_count",
        "line_count - kept AS dropped",
        "inserted",
        "keys - inserted AS updated",
    )
