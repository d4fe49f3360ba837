"""Data profiling and quality audits for the raw feeds in the landing zone."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lead,
    lit,
    sequence,
    size,
    to_date,
    xxhash64,
)

from caseline.functions.cells import as_text
from caseline.model import (
    COUNT_WORKBOOKS,
    DAILY_REPORTS,
    FEATURE_FILES,
    NOWCAST_WORKBOOKS,
    WIDE_FILES,
)
from caseline.operators.columns import union_by_name
from caseline.operators.reports import CELLS, NAME_CELLS, validate_lines
from caseline.session import materialize
from caseline.sources import geojson, wide_csv, workbooks
from caseline.sources.landing import Landing
from caseline.sources.unpack import parse_workbooks
from caseline.sources.verdicts import OK, UNREADABLE

# HyperLogLog sketches with 2^14 registers have about 0.8% relative error and take 8 kB each.
_SKETCH_BITS = 14

_FEEDS = (
    DAILY_REPORTS,
    WIDE_FILES,
    COUNT_WORKBOOKS,
    NOWCAST_WORKBOOKS,
    *geojson.AREA_FEEDS,
)


def profile_column_completeness(lines: DataFrame) -> DataFrame:
    """Return valid, missing and invalid cell counts and max length per report and text column.

    All columns are aggregated first and unpivoted afterwards to avoid exploding the input rows.
    """
    parsers = {cell: parse for cell, (_, parse) in CELLS.items()} | {"remark": as_text}
    profile_exprs = ", ".join(
        f"""struct('{cell}' AS column_name, count({parse(cell)}) AS good,
                   count({as_text(cell)}) AS present, max(length({cell})) AS max_length)"""
        for cell, parse in parsers.items()
    )
    return (
        lines.groupBy("report_date")
        .agg(expr("count(*) AS lines"), expr(f"array({profile_exprs}) AS profiles"))
        .selectExpr("report_date", "lines", "inline(profiles)")
        .selectExpr(
            "report_date",
            "column_name",
            "good AS good_cells",
            "lines - present AS missing_cells",
            "present - good AS bad_cells",
            "max_length",
        )
    )


def estimate_location_coverage(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct raw locations, per report and cumulatively."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish which names are null.
    location_hash = xxhash64(*NAME_CELLS, *map(isnull, NAME_CELLS))
    sketches = lines.groupBy("report_date").agg(
        count("*").alias("line_count"),
        hll_sketch_agg(location_hash, _SKETCH_BITS).alias("sketch"),
    )
    # The unpartitioned window is safe: its input is one fixed-size sketch per calendar day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("report_date"))
    return sketches.select(
        "report_date",
        "line_count",
        hll_sketch_estimate("sketch").alias("locations"),
        hll_sketch_estimate(cumulative_sketch).alias("locations_so_far"),
    )


def compute_reporting_lags(valid_lines: DataFrame) -> DataFrame:
    """Summarise the lag in days between observation date and report date for each country.

    The percentiles are exact. They are computed from a histogram with one row per country and
    lag, so a country's lines are never sorted or collected.
    """
    histogram = valid_lines.groupBy(
        "country", datediff("report_date", "obs_date").alias("lag")
    ).agg(count("*").alias("lines"))
    window = Window.partitionBy("country")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("lines").over(window.orderBy("lag")),
            "n": F.sum("lines").over(window),
        }
    )
    return cumulative_counts.groupBy("country").agg(
        expr("sum(lines) AS line_count"),
        expr("sum(if(lag > 0, lines, 0)) AS stale_lines"),
        expr("min(lag) FILTER (WHERE 2 * reached >= n) AS median_lag"),
        expr("min(lag) FILTER (WHERE 100 * reached >= 95 * n) AS p95_lag"),
        expr("max(lag) AS max_lag"),
    )


def detect_schema_drift(
    count_workbooks: DataFrame, feature_files: DataFrame
) -> DataFrame:
    """List each feed's column or property names with file counts and first/last seen times."""
    headers = (
        parse_workbooks(count_workbooks.select("fetched_at", "body"), only=0)
        .filter("sheets IS NOT NULL")
        .selectExpr(
            "'counts' AS feed",
            "fetched_at",
            f"map_values({workbooks.HEADER_CELLS}).text AS names",
        )
    )
    properties = (
        geojson.with_features(geojson.with_payload(feature_files.drop("file_id")))
        .filter("features IS NOT NULL")
        .selectExpr(
            "feed",
            "fetched_at",
            "flatten(transform(array_compact(features), feature -> map_keys(feature))) AS names",
        )
    )
    # Add a null sentinel to each file's field names; its count is the feed's total file count.
    names_expr = "array_distinct(array_append(coalesce(names, array()), string(NULL)))"
    field_usage = (
        union_by_name([headers, properties])
        .selectExpr("feed", "fetched_at", f"explode({names_expr}) AS field_name")
        .groupBy("feed", "field_name")
        .agg(
            expr("count(*) AS files"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
        )
    )
    field_usage = materialize(field_usage, "field-usage")
    file_counts = field_usage.filter("field_name IS NULL").selectExpr(
        "feed", "files AS feed_files"
    )
    return (
        field_usage.filter("field_name IS NOT NULL")
        .join(file_counts, "feed")
        .selectExpr(
            "feed",
            "field_name",
            "files",
            "feed_files - files AS files_without",
            "first_seen",
            "last_seen",
        )
    )


def audit_files(source: Landing) -> DataFrame:
    """Return the load validation result and data row count for every landed file.

    ``feed`` is the name of the file's table, or ``state`` or ``county`` for feature files.
    """
    validators = [
        (COUNT_WORKBOOKS, COUNT_WORKBOOKS.name, workbooks.judge_count_workbooks),
        (NOWCAST_WORKBOOKS, NOWCAST_WORKBOOKS.name, workbooks.judge_nowcast_workbooks),
    ]
    for feed in geojson.AREA_FEEDS:
        validate = partial(geojson.judge_area_files, feed=feed, rules=source.rules)
        validators.append((FEATURE_FILES, feed.name, validate))
    wide_results = wide_csv.judge_wide_files(
        wide_csv.wide_lines(source.feed(WIDE_FILES))
    )
    results = [(WIDE_FILES, WIDE_FILES.name, wide_results)] + [
        (spec, name, validate(source.feed(spec)).withColumn("data_rows", size("rows")))
        for spec, name, validate in validators
    ]
    return union_by_name(
        validated_files.selectExpr(
            f"'{spec.name}' AS source_table",
            f"'{name}' AS feed",
            "file_id",
            "fetched_at",
            "verdict",
            "if(problem IS NULL, bigint(data_rows), NULL) AS data_rows",
        )
        for spec, name, validated_files in results
    )


def build_fetch_log(source: Landing) -> DataFrame:
    """Return ``feed``, ``fetched_at`` and ``verdict`` for every landed file and daily report.

    A report's lines that arrive on the same day count as one fetch, rejected if none is valid.
    """
    report_fetches = (
        validate_lines(source.feed(DAILY_REPORTS), source.rules)
        .groupBy("report_date", to_date("arrived_at"))
        .agg(
            expr("max(arrived_at) AS fetched_at"),
            expr(f"if(bool_or(reason IS NULL), '{OK}', '{UNREADABLE}') AS verdict"),
        )
        .withColumn("feed", lit(DAILY_REPORTS.name))
    )
    return union_by_name([audit_files(source), report_fetches]).select(
        "feed", "fetched_at", "verdict"
    )


def compute_feed_freshness(fetches: DataFrame, run_day: date) -> DataFrame:
    """Return the fetch count, rejected count and age of the last accepted fetch for each feed
    and calendar day, from the feed's first fetch through ``run_day``.

    ``days_stale`` is the number of days since the last accepted fetch (0 on the day itself), or
    null if there has been none yet. A feed with no fetches gets a single row for ``run_day``.
    """
    feed_col = explode(lit([feed.name for feed in _FEEDS])).alias("feed")
    run_day_rows = fetches.sparkSession.range(1).select(
        feed_col, lit(run_day).alias("day")
    )
    history = fetches.withColumn("day", to_date("fetched_at")).filter(
        col("day") <= run_day
    )
    daily_stats = (
        union_by_name([history, run_day_rows])
        .groupBy("feed", "day")
        .agg(
            expr("count(verdict) AS fetches"),
            expr(f"count_if(verdict <> '{OK}') AS refused"),
            expr(f"max(fetched_at) FILTER (WHERE verdict = '{OK}') AS accepted_at"),
        )
    )
    window = Window.partitionBy("feed").orderBy("day")
    date_ranges = daily_stats.withColumns(
        {
            "last_accepted_at": F.max("accepted_at").over(window),
            "until": coalesce(date_sub(lead("day").over(window), 1), "day"),
        }
    )
    return date_ranges.withColumn(
        "fetch_day", explode(sequence("day", "until"))
    ).selectExpr(
        "feed",
        "fetch_day",
        *(
            f"if(fetch_day = day, {column}, 0) AS {column}"
            for column in ("fetches", "refused")
        ),
        "last_accepted_at",
        "datediff(fetch_day, date(last_accepted_at)) AS days_stale",
    )
