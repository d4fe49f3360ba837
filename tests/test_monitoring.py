"""Tests for feed freshness, district linking and the name rule limit, using small synthetic inputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from caseline.analysis.feed_quality import compute_feed_freshness
from caseline.functions.names import STANDARD_RULES
from caseline.model import NAME_RULES, STORED_REPORTS
from caseline.plans.districts import link_districts
from caseline.sources.landing import Landing
from tests.support.builders import make_df, write_table
from tests.support.compare import assert_same_rows, collect_rows

D1, D2, D3, D4 = (date(2020, 4, day) for day in (1, 2, 3, 4))


def test_feed_staleness_increases_on_days_without_successful_fetch(spark):
    succeeded_at, failed_at, after_run_day = (
        datetime(2020, 4, day, 12) for day in (1, 3, 5)
    )
    rows = [
        ("state", succeeded_at, "ok"),
        ("state", failed_at, "unreadable"),
        ("state", after_run_day, "ok"),
    ]
    fetches_df = make_df(
        spark, "feed string, fetched_at timestamp_ntz, verdict string", rows
    )
    freshness_df = compute_feed_freshness(fetches_df, D4)
    assert sorted(
        collect_rows(freshness_df.filter("feed IN ('state', 'daily_reports')"))
    ) == [
        ("daily_reports", D4, 0, 0, None, None),
        ("state", D1, 1, 0, succeeded_at, 0),
        ("state", D2, 0, 0, succeeded_at, 1),
        ("state", D3, 1, 1, succeeded_at, 2),
        ("state", D4, 0, 0, succeeded_at, 3),
    ]


def test_link_districts_remaps_only_unambiguous_legacy_names(spark, warehouse):
    locations = [
        ("US", "Elm, Ohio", ""),
        ("US", "Elm, Ohio", None),
        ("US", "Ohio", "Elm"),
    ]
    locations += [
        ("Peru", "Elm, Ohio", None),
        ("US", "A, B, C", None),
        ("US", "B, C", "A"),
    ]
    locations += [("US", "C", "A, B"), (None, "Elm, Ohio", None)]
    stored_rows = [(*location, D1, None, None, None, 1, 0, 0) for location in locations]
    linked_df = link_districts(
        make_df(spark, STORED_REPORTS.schema, stored_rows), warehouse
    )
    unchanged_rows = [(*location, D1, 1, 0, 0, 0) for location in locations[3:7]]
    assert_same_rows(
        collect_rows(linked_df),
        [("US", "Ohio", "Elm", D1, 3, 0, 0, 2), *unchanged_rows],
    )
    ambiguous_df = spark.read.parquet(
        warehouse.path("derived", "ambiguous_district_names")
    )
    assert collect_rows(ambiguous_df) == [("US", "A, B, C", 2)]


def test_name_rule_limit_is_configurable(spark, tmp_path):
    write_table(tmp_path, NAME_RULES, STANDARD_RULES[:3])
    assert len(Landing(spark, str(tmp_path), max_name_rules=3).rules) == 3
    with pytest.raises(ValueError, match="at most 2 rules"):
        len(Landing(spark, str(tmp_path), max_name_rules=2).rules)
