"""Change tracking for values that publishers revise between editions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from caseline.functions.literals import literal
from caseline.functions.names import blank_as_null
from caseline.model import (
    COUNTS,
    EDITION_ORDER,
    FETCH_ORDER,
    STORED_NOWCASTS,
    STORED_REPORTS,
    STORED_TOTALS,
)
from caseline.operators.reports import get_latest_counts

_KEY = STORED_REPORTS.key


def build_change_log(editions: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Preview the report merge, classifying each incoming key as insert, update or unchanged."""
    # Fill null names with '' on both sides so the join reuses the aggregations' partitioning.
    nullable_keys = list(STORED_REPORTS.optional_key)
    incoming = get_latest_counts(editions.fillna("", nullable_keys))
    stored = (
        stored_reports.fillna("", nullable_keys)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("matched_rows"),
            *(F.min(column).alias(f"least_{column}") for column in COUNTS),
            *(F.max(column).alias(f"most_{column}") for column in COUNTS),
        )
    )
    unchanged = " AND ".join(
        f"least_{name} = {name} AND most_{name} = {name}" for name in COUNTS
    )
    return (
        incoming.join(stored, list(_KEY), "left")
        .withColumns({column: blank_as_null(column) for column in nullable_keys})
        .selectExpr(
            *_KEY,
            f"""CASE WHEN matched_rows IS NULL THEN 'insert'
                     WHEN {unchanged} THEN 'unchanged' ELSE 'update' END AS change_type""",
            "coalesce(matched_rows, 0) AS matched_rows",
            "most_infections AS old_infections",
            "infections AS new_infections",
        )
    )


def build_revision_history(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's daily counts, versioned by report date."""
    window = Window.partitionBy(*_KEY).orderBy("report_date")
    counts = struct(*COUNTS)
    flagged = editions.withColumn("same", counts.eqNullSafe(lag(counts).over(window)))
    return flagged.filter("NOT same").select(
        *_KEY,
        row_number().over(window).alias("version_no"),
        col("report_date").alias("valid_from"),
        lead("report_date").over(window).alias("valid_to"),
        *COUNTS,
    )


def get_reports_as_of(valid_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return the counts from lines that arrived before ``as_of``, plus the current infections.

    Both views come from the same two aggregations, so the lines are read and shuffled once.
    """
    editions = (
        valid_lines.withColumn("known", expr(f"arrived_at < {literal(as_of)}"))
        .groupBy(*_KEY, "report_date")
        .agg(
            expr("max(if(known, report_date, NULL)) AS known_report"),
            *(
                expr(f"sum(if(known, coalesce({name}, 0), 0)) AS {name}")
                for name in COUNTS
            ),
            expr("sum(coalesce(infections, 0)) AS current_infections"),
        )
    )
    latest_per_key = editions.groupBy(*_KEY).agg(
        F.max("known_report").alias("report_date"),
        *(max_by(column, "known_report").alias(column) for column in COUNTS),
        max_by("current_infections", "report_date").alias("current_infections"),
    )
    return latest_per_key.filter("report_date IS NOT NULL")


def find_case_count_corrections(daily_counts: DataFrame) -> DataFrame:
    """Find the countries and dates whose daily case count changed between workbook editions.

    The number of editions per date is unbounded, so aggregation runs in two stages to avoid
    sorting them in one task: within each fetch hour, then across hours. The number of hours is
    bounded by the time range.
    """
    editions = daily_counts.selectExpr(
        *STORED_TOTALS.key,
        *EDITION_ORDER,
        "unix_date(date(fetched_at)) * 24 + hour(fetched_at) AS fetch_hour",
        "1 AS editions",
        "0 AS corrections",
        "new_cases AS first_cases",
        "new_cases AS last_cases",
        "date(NULL) AS corrected_on",
    )
    hour_cols = ("published_on", "fetch_hour")
    hourly_spans = _merge_edition_spans(
        editions, (*STORED_TOTALS.key, *hour_cols), FETCH_ORDER
    )
    return _merge_edition_spans(hourly_spans, STORED_TOTALS.key, hour_cols).filter(
        "corrections > 0"
    )


def _merge_edition_spans(
    spans: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's edition spans, adding a correction per change between adjacent spans."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    flagged = spans.withColumns(
        {"span": row_number().over(window), "before": lag("last_cases").over(window)}
    ).withColumn("corrects", expr("span > 1 AND first_cases IS DISTINCT FROM before"))
    return flagged.groupBy(*group_cols).agg(
        expr("sum(editions) AS editions"),
        expr("sum(corrections) + count_if(corrects) AS corrections"),
        expr("min_by(first_cases, span) AS first_cases"),
        expr("max_by(last_cases, span) AS last_cases"),
        expr("max(if(corrects, published_on, corrected_on)) AS corrected_on"),
    )


def compare_nowcast_revisions(estimates: DataFrame) -> DataFrame:
    """Compare each day's latest nowcast with its first estimate and first 95% interval."""
    metrics = struct("infections", "infections_lb_95", "infections_ub_95", "r")
    daily_estimates = estimates.groupBy(*STORED_NOWCASTS.key).agg(
        count("*").alias("editions"),
        min_by(metrics, struct(*FETCH_ORDER)).alias("earliest"),
        max_by(metrics, struct(*FETCH_ORDER)).alias("latest"),
    )
    return daily_estimates.filter("editions > 1").selectExpr(
        *STORED_NOWCASTS.key,
        "editions",
        "earliest.infections AS first_infections",
        "latest.infections AS last_infections",
        "earliest.r AS first_r",
        "latest.r AS last_r",
        """if(earliest.infections_lb_95 IS NULL OR earliest.infections_ub_95 IS NULL, NULL,
              latest.infections BETWEEN earliest.infections_lb_95 AND earliest.infections_ub_95)
           AS within_first_bounds""",
    )
