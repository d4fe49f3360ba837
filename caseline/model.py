"""Schemas and keys of the raw feeds, lookup tables and stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

LOCATION = ("country", "province", "district")
COUNTY = ("federal_state", "county")
COUNTS = ("infections", "deaths", "recovered")
GEOGRAPHY = ("fips", "lat", "lon")

# Sort keys that determine precedence: later publications supersede earlier ones.
FETCH_ORDER = ("fetched_at", "file_id")
EDITION_ORDER = ("published_on", "fetched_at", "file_id")
SET_ORDER = ("fetched_at", "set_id")


class Partitioning(NamedTuple):
    """A stored table's partition column and the SQL expression that derives it.

    The expression may only reference key columns, so updates never move a row between partitions.
    """

    column: str
    expression: str


def partition_by_week(date_column: str) -> Partitioning:
    """Partition by calendar week, using its Monday as the partition value."""
    return Partitioning("week", f"trunc(CAST({date_column} AS DATE), 'week')")


def partition_by_date(date_column: str) -> Partitioning:
    """Partition by day, which minimises the data rewritten by updates to the largest tables."""
    return Partitioning("day", date_column)


def partition_by_hash(*columns: str) -> Partitioning:
    """Hash-partition into ``buckets`` partitions, for tables with no date in their key."""
    return Partitioning("bucket", f"pmod(xxhash64({', '.join(columns)}), {{buckets}})")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, flat DDL schema and merge settings."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    # Nullable key columns, in which null and '' are treated as equal.
    optional_key: tuple[str, ...] = ()
    # Columns that are set on insert and never updated.
    insert_only: tuple[str, ...] = ()
    partitioning: Partitioning = partition_by_week("obs_date")

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]


# Raw feeds: one row per report line, or one row per downloaded file.

DAILY_REPORTS = TableSpec(
    "daily_reports",
    "report_date date, arrived_at timestamp_ntz, layout int, country_region string, "
    "province_state string, admin2 string, last_update string, fips string, lat string, "
    "lon string, confirmed string, deaths string, recovered string, remark string",
)
WIDE_FILES = TableSpec(
    "wide_files",
    "file_id bigint, fetched_at timestamp_ntz, set_id bigint, measure_name string, body string",
)
COUNT_WORKBOOKS = TableSpec(
    "count_workbooks",
    "file_id bigint, fetched_at timestamp_ntz, published_on date, body binary",
)
NOWCAST_WORKBOOKS = TableSpec(
    "nowcast_workbooks",
    "file_id bigint, fetched_at timestamp_ntz, area string, body binary",
)
FEATURE_FILES = TableSpec(
    "feature_files",
    "file_id bigint, fetched_at timestamp_ntz, feed string, content_encoding string, body binary",
)

# Lookup tables.

NAME_RULES = TableSpec(
    "name_rules",
    "rule_no bigint, rule_set string, match_mode string, match_text string, new_name string",
)
REGION_CODES = TableSpec(
    "region_codes", "federal_state string, county string, nuts3 string"
)

# Stored tables: long-format time series with one row per location and date.

STORED_REPORTS = TableSpec(
    "stored_reports",
    "country string, province string, district string, obs_date date, fips bigint, lat double, "
    "lon double, infections bigint, deaths bigint, recovered bigint",
    key=(*LOCATION, "obs_date"),
    optional_key=("province", "district"),
    partitioning=partition_by_date("obs_date"),
)
STORED_SERIES = TableSpec(
    "stored_series",
    "country string, province string, obs_date date, lat double, lon double, "
    "infections bigint, deaths bigint, recovered bigint",
    key=("country", "province", "obs_date"),
    optional_key=("province",),
    insert_only=("lat", "lon"),
)
STORED_TOTALS = TableSpec(
    "stored_totals",
    "country string, obs_date date, infections bigint, deaths bigint",
    key=("country", "obs_date"),
)
STORED_STATES = TableSpec(
    "stored_states",
    "federal_state string, obs_date date, infections bigint, deaths bigint",
    key=("federal_state", "obs_date"),
)
STORED_COUNTIES = TableSpec(
    "stored_counties",
    "federal_state string, county string, obs_date date, county_name string, county_type string, "
    "population bigint, infections bigint, deaths bigint, shape_area double, shape_length double",
    key=(*COUNTY, "obs_date"),
)
STORED_NOWCASTS = TableSpec(
    "stored_nowcasts",
    "area string, obs_date date, infections_wo_smoothing bigint, "
    "infections_wo_smoothing_lb_95 bigint, infections_wo_smoothing_ub_95 bigint, "
    "infections bigint, infections_lb_95 bigint, infections_ub_95 bigint, "
    "r double, r_lb_95 double, r_ub_95 double, r_7d double, r_7d_lb_95 double, r_7d_ub_95 double",
    key=("area", "obs_date"),
)

# Append-only forecast output. It has no key, since runs may write duplicate or conflicting rows.
STORED_FORECASTS = TableSpec(
    "stored_forecasts",
    "source_table string, series string, obs_date date, forecast_infections double, "
    "forecasting_date timestamp_ntz",
)

STORED_TABLES = (
    STORED_REPORTS,
    STORED_SERIES,
    STORED_TOTALS,
    STORED_STATES,
    STORED_COUNTIES,
    STORED_NOWCASTS,
)

# Series identifier column for each table that holds one series per country or state.
SERIES_COLUMNS = {
    STORED_REPORTS: "country",
    STORED_SERIES: "country",
    STORED_TOTALS: "country",
    STORED_STATES: "federal_state",
}
