"""Parse and validate landing files one at a time in pure Python, sharing no code with the library."""

from __future__ import annotations

import csv
import gzip
import io
import json
import math
import re
import zipfile
import zlib
from datetime import date, datetime, timedelta
from functools import cache
from types import SimpleNamespace
from xml.dom import minidom

import pyarrow.parquet as pq

NULL_VALUES = {"", "NA", "N/A", "NaN", "null"}
PROPERTIES = {
    "state": {"LAN_ew_GEN": str, "Fallzahl": int, "Death": int},
    "county": {
        **dict.fromkeys(("BL", "county", "GEN", "BEZ"), str),
        **dict.fromkeys(("EWZ", "cases", "deaths"), int),
        **dict.fromkeys(("SHAPE_Area", "SHAPE_Length"), float),
    },
}


class UnreadableFileError(ValueError):
    pass


def require(condition) -> None:
    if not condition:
        raise UnreadableFileError


@cache
def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def apply_name_rules(data_dir: str, rule_set: str, name: str | None) -> str | None:
    """Return the replacement name from the highest-priority matching rule, or None."""
    matches = [
        (rule.rule_no, rule.new_name)
        for rule in table(data_dir, "name_rules")
        if name is not None
        and rule.rule_set == rule_set
        and {
            "equals": name == rule.match_text,
            "contains": rule.match_text in name,
            "contains_any_case": rule.match_text.lower() in name.lower(),
        }[rule.match_mode]
    ]
    return (max if rule_set == "province" else min)(matches)[1] if matches else None


@cache
def judged(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Return a landing table's files in fetch order, with parsed ``rows`` and a ``verdict``."""
    files = []
    for file in sorted(
        table(data_dir, name), key=lambda file: (file.fetched_at, file.file_id)
    ):
        try:
            rows, keys = _READERS[name](data_dir, file)
        except (ValueError, csv.Error, OverflowError):
            rows, status = None, "unreadable"
        else:
            status = "repeated_key" if len(set(keys)) < len(keys) else "ok"
            if name != "wide_files" and any(None in key for key in keys):
                status = "missing_key"
        files.append(SimpleNamespace(**vars(file), rows=rows, verdict=status))
    return files


def get_accepted_files(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [file for file in judged(data_dir, name) if file.verdict == "ok"]


def _parse_number(cell: str, pattern: str) -> float | None:
    if cell in NULL_VALUES:
        return None
    require(re.fullmatch(pattern, cell, re.ASCII))
    return float(cell)


def _parse_wide_lines(_, file):
    """Parse a wide CSV into (country, province, lat, lon, counts by day) rows and their keys."""
    text = (file.body or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    lines = [
        next(csv.reader([line], strict=True))
        for line in re.split("\r?\n", text)
        if line
    ]
    fixed_columns = ["Country/Region", "Province/State", "Lat", "Long"]
    require(lines and all(lines[0].count(name) == 1 for name in fixed_columns))
    date_columns = {
        datetime.strptime(h, "%m/%d/%y").date(): h
        for h in lines[0]
        if h not in fixed_columns
    }
    require(len(date_columns) == len(lines[0]) - len(fixed_columns))
    require(not any(" " in header for header in date_columns.values()))
    rows = []
    for line in lines[1:]:
        cells = dict(zip(lines[0], line, strict=True))
        location = [
            None if cells[name] in NULL_VALUES else cells[name]
            for name in fixed_columns[:2]
        ]
        coordinates = [
            _parse_number(cells[name], r"-?\d{1,3}(\.\d+)?")
            for name in fixed_columns[2:]
        ]
        counts = {
            day: _parse_number(cells[h], r"-?\d{1,12}(\.0+)?")
            for day, h in date_columns.items()
        }
        rows.append((*location, *coordinates, counts))
    return rows, [row[:2] for row in rows]


@cache
def sheets(body: bytes | None) -> dict[str, dict[tuple[int, int], str | float]] | None:
    """Return each sheet's cells keyed by (row, column), or None if the body is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(body or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(body))

    def read_elements(member, tag):
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
        ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    result = {}
    for sheet in read_elements("workbook.xml", "sheet"):
        cells = result[sheet.getAttribute("name")] = {}
        for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (int(c, 36) - 9) * 26**i for i, c in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            if cell_type == "s":
                value = shared_strings[int(raw_value)]
            else:
                value = get_text(cell, "t") if cell_type else float(raw_value)
            if value != "":
                cells[int(row), column] = value
    return result


def _parse_cell(value, dtype):
    if value is None:
        return None
    if dtype is date and isinstance(value, str):
        require(re.fullmatch(r"\d{4}-\d\d-\d\d", value))
        return date.fromisoformat(value)
    if dtype is date:
        return date(1899, 12, 30) + timedelta(math.floor(value))
    require(isinstance(value, str) == (dtype is str))
    require(dtype is not int or (value.is_integer() and abs(value) < 2**63))
    return dtype(value)


def _parse_data_rows(cells, dtypes: dict[int, type]):
    return [
        (
            row,
            *(
                _parse_cell(cells.get((row, column)), dtype)
                for column, dtype in dtypes.items()
            ),
        )
        for row in sorted({row for row, _ in cells} - {1})
    ]


def _parse_count_rows(_, file):
    """Parse a count workbook into (row number, country, day, cases, deaths) rows and their keys."""
    require(sheets(file.body))
    cells = next(iter(sheets(file.body).values()))
    allow_new_headers = file.published_on >= date(2020, 3, 27)
    dtypes = {}
    for dtype, *headers in (
        (
            str,
            "Countries and territories",
            "countriesAndTerritories" if allow_new_headers else None,
        ),
        (date, "DateRep", "dateRep" if allow_new_headers else None),
        (int, "Cases", "cases" if allow_new_headers else None),
        (int, "Deaths", "deaths"),
    ):
        (column,) = [
            col for (row, col), value in cells.items() if row == 1 and value in headers
        ]
        dtypes[column] = dtype
    rows = _parse_data_rows(cells, dtypes)
    return rows, [(country and country[:99], day) for _, country, day, _, _ in rows]


def _parse_nowcast_rows(_, file):
    """Parse a nowcast workbook into (day, twelve values) rows and their keys."""
    cells = (sheets(file.body) or {}).get("Nowcast_R")
    require(cells and max(column for _, column in cells) == 13)
    dtypes = dict(enumerate([date] + [int] * 6 + [float] * 6, start=1))
    rows = [row[1:] for row in _parse_data_rows(cells, dtypes)]
    return rows, [row[:1] for row in rows]


def decompress_body(file) -> bytes | None:
    if file.content_encoding != "gzip" or file.body is None:
        return file.body
    try:
        return gzip.decompress(file.body)
    except (OSError, EOFError, zlib.error):
        return None


def features(file) -> list[dict] | None:
    """Return each feature's properties, or None if the file is not a GeoJSON feature collection."""
    try:
        document = json.loads((decompress_body(file) or b"").decode())
    except ValueError:
        return None
    if not isinstance(document, dict) or not isinstance(document.get("features"), list):
        return None
    records = [
        f.get("properties") if isinstance(f, dict) else None
        for f in document["features"]
    ]
    return [
        properties if isinstance(properties, dict) else {} for properties in records
    ]


def _parse_area_rows(data_dir, file):
    """Return rows in the feed's property order, with state names normalized, and their keys."""
    records = features(file)
    dtypes = PROPERTIES[file.feed]
    require(
        records and all(any(name in feature for feature in records) for name in dtypes)
    )
    rows = []
    for feature in records:
        values = [feature.get(name) for name in dtypes]
        for value, dtype in zip(values, dtypes.values()):
            require(
                value is None
                or type(value) is dtype
                or (dtype, type(value)) == (float, int)
            )
        rows.append(
            (apply_name_rules(data_dir, "state", values[0]) or values[0], *values[1:])
        )
    return rows, [row[: 1 if file.feed == "state" else 2] for row in rows]


_READERS = {
    "wide_files": _parse_wide_lines,
    "count_workbooks": _parse_count_rows,
    "nowcast_workbooks": _parse_nowcast_rows,
    "feature_files": _parse_area_rows,
}
