"""Tests that memory use and shuffles stay bounded as batches grow. All feeds are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from caseline.model import DAILY_REPORTS, STORED_REPORTS, STORED_STATES
from caseline.operators.merge import upsert
from caseline.operators.reports import aggregate_report_versions, validate_lines
from caseline.plans import loads
from caseline.plans.report_tables import split_lines
from caseline.queries.quality import duplicate_report_lines
from caseline.sinks.table import StoredTable
from caseline.sources.landing import Landing
from tests.support.builders import make_df, write_table
from tests.support.compare import assert_same_rows, collect_rows

LARGE_ROW_COUNT = 60_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every write to a stored table."""
    plans = []
    original_replace_partitions = StoredTable.replace_partitions

    def spy_replace_partitions(table, rows, cleared=()):
        plans.append(get_executed_plan(rows))
        original_replace_partitions(table, rows, cleared)

    monkeypatch.setattr(StoredTable, "replace_partitions", spy_replace_partitions)
    return plans


def make_states_df(spark, start_id: int, infections: int, count: int = LARGE_ROW_COUNT):
    return spark.range(start_id, start_id + count).selectExpr(
        "string(id) AS federal_state",
        "DATE '2020-03-01' AS obs_date",
        f"{infections}L AS infections",
        "0L AS deaths",
    )


def test_many_rows_in_small_files_are_not_broadcast(
    spark, warehouse, tmp_path, written_plans
):
    make_states_df(spark, 0, 1).write.parquet(str(tmp_path / "stored_states.parquet"))
    table = warehouse.table(STORED_STATES)
    for batch_df in (
        make_states_df(spark, 10, 2),
        make_states_df(spark, 30, 3),
        make_states_df(spark, 0, 4, count=1),
    ):
        table.upsert(table.stage(batch_df))
    assert ["Broadcast" in plan for plan in written_plans] == [False, False, True]
    counts = dict(table.read().groupBy("infections").count().collect())
    assert counts == {1: 9, 2: 20, 3: LARGE_ROW_COUNT, 4: 1}


def make_report_line(country: str, report_day: int, confirmed: int | str) -> dict:
    return {
        "report_date": date(2020, 3, report_day),
        "arrived_at": datetime(2020, 3, report_day, 12),
        "country_region": country,
        "last_update": "2020-03-01 10:00:00",
        "confirmed": f"{confirmed}",
    }


@pytest.fixture
def sorted_by(monkeypatch):
    """Capture the partition columns of every write, which the write tasks must sort by."""
    partition_columns = set()
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partition_columns.update(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return partition_columns


@pytest.mark.parametrize("districts", [600_000, 1_100_000])
def test_aggregation_partition_count_scales_with_input_size(spark, setting, districts):
    setting("spark.sql.shuffle.partitions", "2")
    template_df = validate_lines(
        make_df(spark, DAILY_REPORTS.schema, [make_report_line("Italy", 1, 1)]), []
    )
    districts_df = spark.range(districts).selectExpr("string(id) AS district")
    versions_df = aggregate_report_versions(
        districts_df.crossJoin(template_df.drop("district").hint("broadcast"))
    )
    partition_sizes_df = (
        versions_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(partition_sizes) == districts
    assert max(partition_sizes) < 250_000


def test_duplicate_lines_are_not_aggregated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path,
        DAILY_REPORTS,
        [make_report_line("Italy", 1, count) for count in (28, "28.0", 28)],
    )
    duplicates_df = duplicate_report_lines(spark, str(tmp_path))
    _, scan_stage_plan = get_executed_plan(duplicates_df).split("Exchange")
    assert "Aggregate" not in scan_stage_plan
    assert [(row.confirmed, row.copies) for row in duplicates_df.collect()] == [
        ("28", 2)
    ]


def test_split_lines_does_not_sort_rows(spark, warehouse, monkeypatch):
    sorted_row_counts = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        sorted_row_counts.append(writer._df.count())
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    for counts in ((7,), (1, 1, "many")):
        lines_df = make_df(
            spark,
            DAILY_REPORTS.schema,
            [make_report_line("Italy", 1, count) for count in counts],
        )
        quarantined_df = split_lines(lines_df, [], warehouse)
    assert dict(quarantined_df.select("confirmed", "reason").collect()) == {
        "many": "bad_number"
    }
    all_lines_df = spark.read.parquet(warehouse.path("derived", "report_lines"))
    assert dict(all_lines_df.groupBy("status").count().collect()) == {
        "usable": 2,
        "quarantined": 1,
    }
    assert not any(sorted_row_counts)


def test_backfill_shuffles_lines_once(spark, warehouse, tmp_path, monkeypatch):
    plans, original_load_batch = [], loads.load_batch

    def spy_load_batch(target, spec, batch, *args):
        plans.append(get_executed_plan(batch))
        return original_load_batch(target, spec, batch, *args)

    monkeypatch.setattr(loads, "load_batch", spy_load_batch)
    write_table(
        tmp_path,
        DAILY_REPORTS,
        [make_report_line("Italy", day, 3) for day in (1, 2, 2)],
    )
    result = loads.backfill_daily_reports(
        Landing(spark, str(tmp_path)), warehouse, date(2020, 3, 1)
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert [row.infections for row in result.table.collect()] == [6]


def test_large_upsert_matches_default_upsert_and_uses_four_shuffles(spark):
    def make_reports_df(infections, *locations):
        common_fields = {"obs_date": date(2020, 3, 1), "infections": infections}
        location_fields = [
            {"country": country, "province": province}
            for country, province in locations
        ]
        return make_df(
            spark,
            STORED_REPORTS.schema,
            [fields | common_fields for fields in location_fields],
        )

    stored_df = make_reports_df(
        1, ("Italy", None), ("Italy", ""), ("Italy", ""), ("Peru", None), (None, None)
    )
    batch_df = make_reports_df(2, ("Italy", None), ("Peru", "North"), (None, None))
    merged_df = upsert(stored_df, batch_df, STORED_REPORTS, large=True)
    assert get_executed_plan(merged_df).count("Exchange") == 4
    assert_same_rows(
        collect_rows(merged_df),
        collect_rows(upsert(stored_df, batch_df, STORED_REPORTS)),
    )
