"""Read daily reports from CSV files named ``MM-DD-YYYY.csv``, whose headers change over time.

A single CSV scan would apply one header to all files by position and silently swap columns. To
handle this schema drift, files are grouped by header and each group is read with its own schema.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caseline import files
from caseline.functions import cells
from caseline.functions.dates import parse_report_file_date
from caseline.operators.columns import compute_once, union_by_name
from caseline.session import create_empty_df

# Header-to-column mappings for the two known layouts, in file order.
LAYOUTS = {
    1: {
        "Province/State": "province_state",
        "Country/Region": "country_region",
        "Last Update": "last_update",
        "Confirmed": "confirmed",
        "Deaths": "deaths",
        "Recovered": "recovered",
    },
    2: {
        "FIPS": "fips",
        "Admin2": "admin2",
        "Province_State": "province_state",
        "Country_Region": "country_region",
        "Last_Update": "last_update",
        "Lat": "lat",
        "Long_": "lon",
        "Confirmed": "confirmed",
        "Deaths": "deaths",
        "Recovered": "recovered",
        "Remark": "remark",
    },
}
_HEADER_TO_COLUMN = LAYOUTS[1] | LAYOUTS[2]
_COLUMNS = tuple(LAYOUTS[2].values())
_REQUIRED_COLUMNS = frozenset(LAYOUTS[1].values())

FILE_PATTERN = "[0-9][0-9]-[0-9][0-9]-[0-9][0-9][0-9][0-9].csv"

# RFC 4180: quotes are escaped by doubling, and a quoted field may span lines.
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

# Number of bytes read from each file to extract its header and check for data lines.
_HEADER_READ_BYTES = 8192


class LayoutError(ValueError):
    """Raised when a report header is missing a required column or contains a duplicate column."""


class ReportFile(NamedTuple):
    """A report file's URI, the date in its name, its header, and whether it has data lines."""

    uri: str
    day: date
    header: str
    has_lines: bool


def list_report_files(
    spark: SparkSession, paths: str | Sequence[str], start_date: date, end_date: date
) -> list[ReportFile]:
    """Recursively list the non-blank report files in ``paths`` within the inclusive date range.

    Only the first few kilobytes of each are read. Files named for other dates are not opened.
    """
    files_df = spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True, pathGlobFilter=FILE_PATTERN
    )
    date_col = parse_report_file_date("_metadata.file_name")
    in_range_df = files_df.filter(
        date_col.between(start_date.isoformat(), end_date.isoformat())
    )
    # Only paths and dates are collected; Spark already holds the file listing on the driver.
    dated_files = in_range_df.select("_metadata.file_path", date_col).collect()
    prefixes = files.read_file_headers(
        spark, [unquote(uri) for uri, _ in dated_files], _HEADER_READ_BYTES
    )
    report_files = []
    for (uri, report_date), prefix in zip(dated_files, prefixes):
        if lines := re.findall(r"[^\r\n]+", prefix.decode("utf-8-sig", "replace")):
            has_lines = len(lines) > 1 or len(prefix) == _HEADER_READ_BYTES
            report_files.append(ReportFile(uri, report_date, lines[0], has_lines))
    return report_files


def read_report_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    start_date: date = date.min,
    end_date: date = date.max,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Recursively read the report files in ``paths`` within the inclusive date range.

    Fields are read as strings, using the column names of the landed report table. ``report_date``
    comes from the file's name and ``arrived_at`` from its modification time.

    By default each line is one record, so large files are splittable and corruption affects only
    its own line. A line with the wrong field count or invalid quoting gets null fields, with its
    raw text in ``malformed_line``. With ``multiline``, quoted fields may contain line breaks; each
    file is then read by one task, and a record that does not match the header fails the read.
    """
    uris_by_header = defaultdict(list)
    for file in list_report_files(spark, paths, start_date, end_date):
        uris_by_header[file.header].append(file.uri)
    string_fields = ", ".join(
        f"{column} string" for column in (*_COLUMNS, "malformed_line")
    )
    empty_df = create_empty_df(
        spark, f"report_date date, arrived_at timestamp_ntz, {string_fields}"
    )
    return union_by_name(
        [
            empty_df,
            *(
                _read_layout(spark, *group, multiline)
                for group in uris_by_header.items()
            ),
        ]
    )


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri))


def _read_layout(
    spark: SparkSession, header: str, uris: list[str], multiline: bool
) -> DataFrame:
    header_names = next(csv.reader([header]))
    columns = [
        _HEADER_TO_COLUMN.get(name, f"unused_{i}")
        for i, name in enumerate(header_names)
    ]
    if missing_columns := _REQUIRED_COLUMNS.difference(columns):
        raise LayoutError(
            f"{uris[0]} has no column for {', '.join(sorted(missing_columns))}."
        )
    if len(set(columns)) < len(columns):
        raise LayoutError(f"{uris[0]} names a column twice: {header}")
    paths = list(map(literal_path, uris))
    known_columns = [name for name in columns if name in _COLUMNS]
    metadata_columns = (
        parse_report_file_date("_metadata.file_name").alias("report_date"),
        F.expr("CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS arrived_at"),
    )
    if multiline:
        reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
        return (
            reader.options(**READ_OPTIONS, mode="FAILFAST")
            .csv(paths)
            .select(*metadata_columns, *known_columns)
        )

    lines_df = (
        spark.read.text(paths)
        .filter(~col("value").isin("", header))
        .select(*metadata_columns, "value")
    )
    is_well_formed = f"array_size(fields) = {len(columns)}"
    field_exprs = {
        name: cells.unescape_quotes(f"get(fields, {columns.index(name)})")
        for name in known_columns
    }
    return compute_once(lines_df, fields=cells.split_csv_line("value")).selectExpr(
        "report_date",
        "arrived_at",
        *(
            f"if({is_well_formed}, nullif({expr}, ''), NULL) AS {name}"
            for name, expr in field_exprs.items()
        ),
        f"if({is_well_formed}, NULL, value) AS malformed_line",
    )
