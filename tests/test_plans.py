"""Tests for the physical plan properties that let the jobs scale on a large cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest

from caseline.model import STORED_REPORTS
from caseline.operators.merge import apply_changes, upsert
from caseline.queries import names, quality, revisions, series
from caseline.session import create_empty_df
from caseline.sources.landing import Landing
from caseline.sources.tables import read_table
from tests.support.builders import make_df


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_name_matching_uses_only_equi_joins(spark, sample_dir, plan):
    plan_text = plan(names.unmatched_country_names(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop", plan_text)


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(series.top_locations_by_increase(spark, sample_dir))
    assert re.search("WindowGroupLimit .* 3, Partial", plan_text)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan):
    provinces_plan = plan(series.country_province_series(spark, sample_dir))
    assert "EqualTo(country,United States)" in provinces_plan
    assert "fips" not in provinces_plan
    lines_df = Landing(spark, sample_dir).report_lines(
        date(2020, 4, 23), date(2020, 5, 2)
    )
    assert "GreaterThanOrEqual(report_date,2020-04-23)" in plan(lines_df)
    assert "remark" not in plan(revisions.reporting_lag_profile(spark, sample_dir))


def test_apply_changes_scans_stored_table_once(spark, sample_dir, plan):
    rows = [
        {"country": name, "obs_date": date(2020, 3, 1)} for name in ("Italy", "Utopia")
    ]
    changes_df = make_df(spark, STORED_REPORTS.schema, rows).selectExpr(
        "*", "country > 'J' AS is_new"
    )
    merged_df = apply_changes(
        read_table(spark, sample_dir, STORED_REPORTS), changes_df, STORED_REPORTS
    )
    assert plan(merged_df).count("FileScan") == 1


def test_upsert_splits_skewed_key_across_tasks(spark, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")

    def make_reports_df(row_count, country_expr, infections_expr):
        df = spark.range(0, row_count, numPartitions=8).selectExpr(
            f"string({country_expr}) AS country",
            "DATE '2020-03-01' AS obs_date",
            infections_expr,
        )
        return df.to(create_empty_df(spark, STORED_REPORTS.schema).schema)

    stored_df = make_reports_df(
        100_000, "if(id % 2 = 0, 0, id)", "xxhash64(id) AS infections"
    )
    merged_df = upsert(
        stored_df, make_reports_df(3, "id", "7L AS infections"), STORED_REPORTS
    )
    updated_df = merged_df.filter("infections = 7")
    assert len(updated_df.collect()) == 50_000 + 2
    assert "skew=true" in plan(updated_df)
