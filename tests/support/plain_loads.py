"""Plain-Python reference implementations of the file-based jobs, applying files sequentially."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

from caseline import model
from caseline.queries.common_sql import SCREENED_LINES
from tests.support.compare import run_sql
from tests.support.plain_files import (
    get_accepted_files,
    features,
    judged,
    decompress_body,
    apply_name_rules,
    sheets,
    table,
)

FILE_TABLES = ("wide_files", "count_workbooks", "nowcast_workbooks", "feature_files")
MEASURES = ("infections", "deaths", "recovered")


def _read_stored_rows(data_dir, table_name) -> list[tuple]:
    return [tuple(vars(row).values()) for row in table(data_dir, table_name)]


def _flatten_rows(rows_by_key: dict) -> list[tuple]:
    return [(*key, *values) for key, values in rows_by_key.items()]


def landed_file_audit(data_dir):
    for table_name in FILE_TABLES:
        for file in judged(data_dir, table_name):
            yield table_name, file.file_id, file.verdict, (
                None if file.rows is None else len(file.rows)
            )


def feed_freshness(data_dir, run_day):
    deliveries_sql = f"""
        WITH {SCREENED_LINES} SELECT max(arrived_at), bool_or(reason IS NULL)
        FROM screened GROUP BY report_date, CAST(arrived_at AS DATE)"""
    fetches_by_feed = defaultdict(
        list, daily_reports=run_sql(data_dir, deliveries_sql)[1]
    )
    for table_name in FILE_TABLES:
        for file in judged(data_dir, table_name):
            fetches_by_feed[getattr(file, "feed", table_name)].append(
                (file.fetched_at, file.verdict == "ok")
            )
    for feed, fetches in fetches_by_feed.items():
        day, last_ok = min(min(fetches)[0].date(), run_day), None
        while day <= run_day:
            times = [
                fetched_at if is_ok else None
                for fetched_at, is_ok in fetches
                if fetched_at.date() == day
            ]
            last_ok = max(filter(None, times), default=last_ok)
            yield feed, day, len(times), times.count(None), last_ok, last_ok and (
                day - last_ok.date()
            ).days
            day += timedelta(1)


def unpivot_wide_files(data_dir):
    for file in judged(data_dir, "wide_files"):
        for line_no, (*location, counts) in enumerate(file.rows or [], start=1):
            for day, total in counts.items():
                yield file.file_id, line_no, day, file.measure_name, *location, total


def _greatest(*values):
    return max({*values} - {None}, default=None)


def _aligned_sets(data_dir, normalize):
    """Yield each accepted set in fetch order: its id and [lat, lon, *measures] by location and day."""
    files_by_set = defaultdict(list)
    for file in get_accepted_files(data_dir, "wide_files"):
        files_by_set[file.set_id].append(file)
    for set_id, files in sorted(
        files_by_set.items(), key=lambda item: (item[1][-1].fetched_at, item[0])
    ):
        if len(files) < len(MEASURES):
            continue
        rows = defaultdict(lambda: [None] * 5)
        for file in files:
            for country, province, *coordinates, counts in file.rows:
                for day, total in (
                    counts.items() if (location := normalize(country, province)) else ()
                ):
                    row = rows[*location, day]
                    measure_index = 2 + MEASURES.index(file.measure_name)
                    row[measure_index] = (row[measure_index] or 0) + (total or 0)
                    if file.measure_name == "deaths":
                        row[:2] = map(_greatest, row, coordinates)
        yield set_id, rows


def align_wide_measures(data_dir):
    for set_id, rows in _aligned_sets(data_dir, lambda *location: location):
        yield from ((set_id, *row) for row in _flatten_rows(rows))


def _harmonized_sets(data_dir):
    def normalize_location(*names):
        country, province = (
            None if (name or "").lower() == "none" else name for name in names
        )
        province = None if province == "Recovered" else province
        country = apply_name_rules(data_dir, "province", province) or country
        country = apply_name_rules(data_dir, "country", country) or country
        return country and (country[:99], province and province[:99])

    for set_id, rows in _aligned_sets(data_dir, normalize_location):
        yield set_id, {
            key: [*row[:2], *(n or 0 for n in row[2:])] for key, row in rows.items()
        }


def wide_series_load(data_dir):
    rows_by_key = defaultdict(list)
    for row in _read_stored_rows(data_dir, "stored_series"):
        rows_by_key[row[0], row[1] or None, row[2]].append(list(row))
    for _, rows in _harmonized_sets(data_dir):
        for key, values in rows.items():
            for row in rows_by_key.setdefault(key, [[*key, *values]]):
                row[5:] = values[2:]
    return [row for rows in rows_by_key.values() for row in rows]


def _kilometres(*positions):
    def to_unit_vector(lat, lon):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        *(to_unit_vector(*map(math.radians, position)) for position in positions)
    )
    return round(2 * 6371 * math.asin(chord / 2))


def outdated_coordinates(data_dir):
    published_coordinates = {
        key[:2]: tuple(row[:2])
        for _, rows in _harmonized_sets(data_dir)
        for key, row in rows.items()
        if None not in row[:2]
    }
    rows = _read_stored_rows(data_dir, "stored_series")
    for (location, old), count in Counter(
        ((r[0], r[1] or None), r[3:5]) for r in rows
    ).items():
        if (new := published_coordinates.get(location, old)) != old:
            yield *location, *old, count, *new, (
                None if None in old else _kilometres(old, new)
            )


def streamed_wide_counts(data_dir):
    """Return the streamed long-format table, omitting coordinates as they depend on arrival order."""
    sets = _harmonized_sets(data_dir)
    return _flatten_rows(
        {key: (*row[2:], set_id) for set_id, rows in sets for key, row in rows.items()}
    )


def scan_workbook_cells(data_dir):
    for table_name in ("count_workbooks", "nowcast_workbooks"):
        for file in table(data_dir, table_name):
            for sheet_no, (sheet_name, cells) in enumerate(
                (sheets(file.body) or {}).items(), start=1
            ):
                for address, value in cells.items():
                    values = (value, None) if isinstance(value, str) else (None, value)
                    yield table_name, file.file_id, sheet_no, *address, sheet_name, *values


def conform_count_workbooks(data_dir):
    for file in judged(data_dir, "count_workbooks"):
        for row_no, *values in file.rows or []:
            yield file.file_id, row_no, file.published_on, *values


def _compute_running_totals(data_dir):
    """Yield (file, (country, day), daily counts, running totals) in publication order."""
    for file in sorted(
        get_accepted_files(data_dir, "count_workbooks"),
        key=lambda file: file.published_on,
    ):
        totals = defaultdict(lambda: [0, 0])
        for _, raw_country, day, *daily_counts in sorted(
            file.rows, key=lambda row: row[2]
        ):
            country = raw_country[:99]
            totals[country] = [
                total + (count or 0)
                for total, count in zip(totals[country], daily_counts)
            ]
            yield file, (country, day), daily_counts, totals[country]


def running_totals(data_dir):
    return [
        (file.file_id, *key, *counts, *totals)
        for file, key, counts, totals in _compute_running_totals(data_dir)
    ]


def stream_cumulative_counts(data_dir, run_day=None):
    rows = {
        row[:2]: (*row[2:], None)
        for row in _read_stored_rows(data_dir, "stored_totals")
    }
    for file, key, daily_counts, totals in _compute_running_totals(data_dir):
        if run_day in (None, file.published_on):
            reported_totals = (
                0 if count is None else total
                for count, total in zip(daily_counts, totals)
            )
            rows[key] = (*reported_totals, file.published_on)
    return _flatten_rows(rows)


def cumulative_counts_load(data_dir, run_day):
    return [row[:-1] for row in stream_cumulative_counts(data_dir, run_day)]


def daily_count_corrections(data_dir):
    versions_by_key = defaultdict(list)
    for file, key, (cases, _), _ in _compute_running_totals(data_dir):
        versions_by_key[key].append((cases, file.published_on))
    for key, versions in versions_by_key.items():
        if correction_days := [
            day for (old, _), (new, day) in zip(versions, versions[1:]) if old != new
        ]:
            yield *key, len(versions), len(correction_days), versions[0][0], versions[
                -1
            ][0], correction_days[-1]


def _nowcast_versions(data_dir):
    versions_by_key = defaultdict(list)
    for file in get_accepted_files(data_dir, "nowcast_workbooks"):
        for day, *values in file.rows:
            versions_by_key[file.area, day].append(values)
    return versions_by_key.items()


def nowcast_load(data_dir):
    return [(*key, *versions[-1]) for key, versions in _nowcast_versions(data_dir)]


def stream_nowcast_revisions(data_dir):
    return [
        (*key, *versions[-1], len(versions))
        for key, versions in _nowcast_versions(data_dir)
    ]


def nowcast_revision_spread(data_dir):
    for key, (first, *revisions) in _nowcast_versions(data_dir):
        if revisions:
            last = revisions[-1]
            within_interval = (
                None
                if None in (last[3], *first[4:6])
                else first[4] <= last[3] <= first[5]
            )
            yield *key, len(revisions) + 1, first[3], last[3], first[6], last[
                6
            ], within_interval


def _latest_snapshots(data_dir, feed):
    """Return the latest values and their source file id, keyed by area and day."""
    key_length = 1 if feed == "state" else 2
    return {
        (*row[:key_length], file.fetched_at.date()): (*row[key_length:], file.file_id)
        for file in get_accepted_files(data_dir, "feature_files")
        if file.feed == feed
        for row in file.rows
    }


def _merged_snapshots(data_dir, feed, table_name, key_length):
    stored = {
        row[:key_length]: row[key_length:]
        for row in _read_stored_rows(data_dir, table_name)
    }
    return stored, stored | {
        key: row[:-1] for key, row in _latest_snapshots(data_dir, feed).items()
    }


def state_snapshot_load(data_dir):
    return _flatten_rows(_merged_snapshots(data_dir, "state", "stored_states", 2)[1])


def county_snapshot_load(data_dir):
    return _flatten_rows(_merged_snapshots(data_dir, "county", "stored_counties", 3)[1])


def republish_changed_days(data_dir):
    stored, merged = _merged_snapshots(data_dir, "county", "stored_counties", 3)
    inserted = Counter(key[2] for key in merged if key not in stored)
    updated = Counter(key[2] for key in stored if stored[key] != merged[key])
    for day, row_count in Counter(key[2] for key in merged).items():
        yield day, row_count, inserted[day], updated[day], inserted[day] + updated[
            day
        ] > 0


def stream_area_snapshots(data_dir):
    for (state, day), values in _latest_snapshots(data_dir, "state").items():
        yield "state", state, None, day, *values
    for key, values in _latest_snapshots(data_dir, "county").items():
        yield "county", *key, *values[3:5], values[-1]


def stream_distinct_fetches(data_dir):
    groups = defaultdict(list)
    for file in judged(data_dir, "feature_files"):
        if (content := decompress_body(file)) is not None:
            groups[file.feed, file.fetched_at.date(), content].append(file)
    for (feed, day, content), files in groups.items():
        yield files[0].file_id, feed, day, files[0].fetched_at, len(files), len(content)


def _flatten_properties(properties: dict, prefix: str = ""):
    for name, value in properties.items():
        match value:
            case dict():
                yield from _flatten_properties(value, f"{prefix}{name}.")
            case bool():
                yield prefix + name, "boolean", str(value).lower(), None
            case str():
                yield prefix + name, "text", value, None
            case int() | float():
                yield prefix + name, "number", None, value
            case _:
                yield prefix + name, "null" if value is None else "list", None, None


def flatten_feature_properties(data_dir):
    for file in table(data_dir, "feature_files"):
        for feature_no, properties in enumerate(features(file) or [], start=1):
            yield from (
                (file.file_id, feature_no, *leaf)
                for leaf in _flatten_properties(properties)
            )


def feed_header_drift(data_dir):
    headers = []
    for file in table(data_dir, "count_workbooks"):
        if workbook := sheets(file.body):
            cells = next(iter(workbook.values())).items()
            column_names = {
                value
                for (row, _), value in cells
                if row == 1 and isinstance(value, str)
            }
            headers.append(("counts", file.fetched_at, column_names))
    for file in table(data_dir, "feature_files"):
        if (parsed_features := features(file)) is not None:
            headers.append((file.feed, file.fetched_at, set().union(*parsed_features)))
    file_counts = Counter(feed for feed, _, _ in headers)
    fetch_times = defaultdict(list)
    for feed, fetched_at, column_names in headers:
        for name in column_names:
            fetch_times[feed, name].append(fetched_at)
    for (feed, name), times in fetch_times.items():
        yield feed, name, len(times), file_counts[feed] - len(times), min(times), max(
            times
        )
