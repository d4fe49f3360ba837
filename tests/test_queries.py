"""Check every query against an independent reference implementation, on realistic and edge-case data."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from caseline.model import REGION_CODES
from caseline.queries import (
    feeds,
    names,
    publishing,
    quality,
    revisions,
    series,
)
from tests.support import plain_loads
from tests.support.builders import write_table
from tests.support.compare import assert_same_rows
from tests.support.plain_files import table

SQL = {
    feeds.scan_dated_csv: feeds.REPORT_FILE_LINES_SQL,
    feeds.conform_daily_reports: feeds.CONFORMED_LINES_SQL,
    feeds.consolidate_daily_reports: feeds.REPORT_EDITIONS_SQL,
    feeds.report_calendar: feeds.REPORT_CALENDAR_SQL,
    names.location_name_map: names.LOCATION_NAME_MAP_SQL,
    names.name_rule_hits: names.NAME_RULE_HITS_SQL,
    names.name_cut_collisions: names.NAME_CUT_COLLISIONS_SQL,
    names.unmatched_country_names: names.UNMATCHED_COUNTRY_NAMES_SQL,
    names.repair_stored_reports: names.REPAIRED_REPORTS_SQL,
    names.link_district_histories: names.LINKED_DISTRICTS_SQL,
    names.enrich_county_regions: names.COUNTY_REGIONS_SQL,
    quality.duplicate_report_lines: quality.DUPLICATE_REPORT_LINES_SQL,
    quality.quarantine_report_lines: quality.QUARANTINED_LINES_SQL,
    quality.column_fill_profile: quality.COLUMN_FILL_PROFILE_SQL,
    quality.repeated_stored_keys: quality.REPEATED_STORED_KEYS_SQL,
    quality.falling_totals: quality.FALLING_TOTALS_SQL,
    quality.stalled_locations: quality.STALLED_LOCATIONS_SQL,
    quality.state_county_reconciliation: quality.STATE_COUNTY_RECONCILIATION_SQL,
    quality.cross_source_reconciliation: quality.CROSS_SOURCE_RECONCILIATION_SQL,
    revisions.report_change_log: revisions.REPORT_CHANGE_LOG_SQL,
    revisions.report_revision_history: revisions.REPORT_REVISION_HISTORY_SQL,
    revisions.reports_as_known_at: revisions.REPORTS_AS_KNOWN_AT_SQL,
    revisions.reporting_lag_profile: revisions.REPORTING_LAG_PROFILE_SQL,
    series.series_daily_totals: series.SERIES_DAILY_TOTALS_SQL,
    series.series_catalog: series.SERIES_CATALOG_SQL,
    series.country_province_series: series.COUNTRY_PROVINCE_SERIES_SQL,
    series.location_hierarchy_totals: series.LOCATION_HIERARCHY_TOTALS_SQL,
    series.daily_new_cases: series.DAILY_NEW_CASES_SQL,
    series.fill_series_gaps: series.FILLED_SERIES_SQL,
    series.top_locations_by_increase: series.TOP_LOCATIONS_BY_INCREASE_SQL,
    series.weekly_country_counts: series.WEEKLY_COUNTRY_COUNTS_SQL,
    series.county_weekly_incidence: series.COUNTY_WEEKLY_INCIDENCE_SQL,
    series.region_daily_totals: series.REGION_DAILY_TOTALS_SQL,
    publishing.publish_extracts: publishing.PUBLISHED_LINES_SQL,
    publishing.wide_series_export: publishing.WIDE_SERIES_LINES_SQL,
}
REFERENCE_LOADS = {
    feeds.unpivot_wide_files: plain_loads.unpivot_wide_files,
    feeds.align_wide_measures: plain_loads.align_wide_measures,
    feeds.scan_workbook_cells: plain_loads.scan_workbook_cells,
    feeds.conform_count_workbooks: plain_loads.conform_count_workbooks,
    feeds.running_totals: plain_loads.running_totals,
    feeds.flatten_feature_properties: plain_loads.flatten_feature_properties,
    quality.landed_file_audit: plain_loads.landed_file_audit,
    quality.outdated_coordinates: plain_loads.outdated_coordinates,
    quality.feed_header_drift: plain_loads.feed_header_drift,
    revisions.daily_count_corrections: plain_loads.daily_count_corrections,
    revisions.nowcast_revision_spread: plain_loads.nowcast_revision_spread,
    publishing.republish_changed_days: plain_loads.republish_changed_days,
}

pytestmark = pytest.mark.parametrize("data", ["sample", "awkward"])


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Run the selected tests' queries concurrently, since query planning dominates their runtime."""

    def run_query(query, data):
        df = query(spark, folders[data])
        return df.columns, df.collect()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(folders, data):
    return folders[data]


@pytest.fixture
def rows(running, query, data):
    return running[query, data].result()[1]


@parametrize_queries(*REFERENCE_LOADS)
def test_result_matches_sequential_reference_implementation(query, rows, data_dir):
    assert rows
    assert_same_rows(rows, REFERENCE_LOADS[query](data_dir))


@parametrize_queries(quality.approx_location_counts)
def test_approx_location_counts_are_within_five_percent(rows, data_dir):
    lines = table(data_dir, "daily_reports")
    seen_locations = set()
    assert sorted(row.report_date for row in rows) == sorted(
        {line.report_date for line in lines}
    )
    for row in sorted(rows):
        report_lines = [line for line in lines if line.report_date == row.report_date]
        locations = {
            (line.country_region, line.province_state, line.admin2)
            for line in report_lines
        }
        seen_locations |= locations
        assert row.line_count == len(report_lines)
        assert row.locations == pytest.approx(len(locations), rel=0.05, abs=2)
        assert row.locations_so_far == pytest.approx(
            len(seen_locations), rel=0.05, abs=2
        )


@parametrize_queries(quality.approx_infection_quantiles)
def test_approx_quantile_rank_error_is_within_half_a_percent(rows, data_dir):
    stored_reports = table(data_dir, "stored_reports")
    assert sum(row.row_count for row in rows) == len(stored_reports)
    for row in rows:
        values = sorted(
            report.infections
            for report in stored_reports
            if report.obs_date == row.obs_date
        )
        row_count = len(values)
        assert row.row_count == row_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )
