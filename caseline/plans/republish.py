"""Load county snapshots and republish only the daily county extracts whose data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct

from caseline import files
from caseline.model import FEATURE_FILES, FETCH_ORDER, STORED_COUNTIES
from caseline.operators.merge import get_latest_per_key, upsert
from caseline.plans.loads import load_batch
from caseline.session import cached, materialize, run_concurrently
from caseline.sinks.csv_files import write_daily_extracts
from caseline.sinks.warehouse import Warehouse
from caseline.sources.geojson import COUNTY_FEED, judge_area_files
from caseline.sources.landing import Landing
from caseline.sources.verdicts import get_accepted_rows, get_rejected_files

DAILY_EXTRACT = "counties_by_day"
_SORT_COLUMNS = ("county", "federal_state")


def republish_changed_days(source: Landing, target: Warehouse) -> DataFrame:
    """Run the county load and keep one CSV folder per day in sync with the table.

    Returns one row per day with the merged row count, the inserted and changed counts, and whether
    the day was republished. Use this job instead of the plain county load; do not run both.

    Extracts are published before the table is merged. If a run fails between the two steps, the
    retry detects the same changes, so none go unpublished.
    """
    spec = STORED_COUNTIES
    output_dir = target.path("extracts", DAILY_EXTRACT)
    table = target.table(spec)
    table.recover()
    stored_df = table.read()
    with (
        cached(
            judge_area_files(source.feed(FEATURE_FILES), COUNTY_FEED, source.rules)
        ) as validated_df,
        cached(
            get_latest_per_key(get_accepted_rows(validated_df), spec.key, FETCH_ORDER)
        ) as batch,
    ):
        changes_df, _ = run_concurrently(
            source.spark,
            lambda: materialize(
                _count_changes_per_day(stored_df, batch), "county-changes"
            ),
            lambda: _publish_initial_extracts(stored_df, output_dir),
        )
        changed_days = (
            changes_df.filter("republished").agg(collect_list("obs_date")).first()[0]
        )
        if changed_days:
            is_changed_day = col("obs_date").isin(changed_days)
            merged_df = upsert(
                stored_df.filter(is_changed_day), batch.filter(is_changed_day), spec
            )
            write_daily_extracts(merged_df, _SORT_COLUMNS, output_dir)
        updates_df = batch.filter(col("obs_date").isin(changed_days))
        load_batch(
            target,
            spec,
            updates_df,
            source.scope,
            {"refused": get_rejected_files(validated_df)},
        )
    return changes_df


def _publish_initial_extracts(stored_df: DataFrame, output_dir: str) -> None:
    marker_path = f"{output_dir}/_published"
    if not files.exists(stored_df.sparkSession, marker_path):
        write_daily_extracts(stored_df, _SORT_COLUMNS, output_dir)
        files.write_text(stored_df.sparkSession, marker_path, "")


def _count_changes_per_day(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    key_columns = list(STORED_COUNTIES.key)
    value_struct = struct(*STORED_COUNTIES.values)
    joined_df = stored_df.select(*key_columns, value_struct.alias("old")).join(
        batch.select(*key_columns, value_struct.alias("new")), key_columns, "full"
    )
    daily_counts_df = joined_df.groupBy("obs_date").agg(
        expr("count(*) AS row_count"),
        expr("count_if(old IS NULL) AS inserted"),
        expr("count_if(old <> new) AS changed"),
    )
    return daily_counts_df.withColumn("republished", expr("inserted + changed > 0"))
