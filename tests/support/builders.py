"""Build landing files and Parquet tables for tests. All names and values are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from caseline.model import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    types = TableSpec("", schema).types
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[t] for c, t in types.items()})
    )


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, spec: TableSpec, rows, part: str | None = None) -> None:
    """Write a table as a single Parquet file, or add the part file ``part`` to its directory."""
    path = data_dir / f"{spec.name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec.schema, rows), path)


def write_landing_file(
    path: Path, content: str | bytes, mtime: datetime | None = None
) -> None:
    """Write a landing file, optionally setting its modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    if mtime:
        os.utime(path, (mtime.timestamp(), mtime.timestamp()))


def csv_text(rows, line_ending: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def feature_collection(*properties, **json_options) -> bytes:
    geometry = {"type": "Polygon", "coordinates": [[[1.5, 2], [3, 4.25], [1.5, 2]]]}
    features = [
        {"type": "Feature", "properties": p, "geometry": geometry} for p in properties
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, **json_options
    ).encode()


def state_feature(name: str | None, cases: int | None) -> dict:
    return {"LAN_ew_GEN": name, "Fallzahl": cases, "Death": 0}


def county_feature(name: str, cases: int | None) -> dict:
    names = {"BL": "Hessen", "county": name, "GEN": name, "BEZ": "Landkreis"}
    return names | {
        "EWZ": 1000,
        "cases": cases,
        "deaths": 0,
        "SHAPE_Area": 1.5,
        "SHAPE_Length": 2,
    }


def make_workbook(sheets: dict[str, list], use_shared_strings: bool = True) -> bytes:
    """Build an XLSX file. Sheets are stored in reverse so ZIP member order differs from sheet order."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values, row_num: int) -> str:
        non_null = ((i, value) for i, value in enumerate(values) if value is not None)
        cells = "".join(
            render_cell(value, f"{_column_letters(i)}{row_num}")
            for i, value in non_null
        )
        return f'<row r="{row_num}">{cells}</row>'

    xml_by_sheet = {
        name: "".join(
            render_row(values, row_num) for row_num, values in enumerate(rows, start=1)
        )
        for name, rows in sheets.items()
    }
    return make_workbook_from_xml(xml_by_sheet, "".join(shared_strings))


def make_workbook_from_xml(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from raw XML for each sheet's rows and the shared string items."""
    members, sheets_xml, rels_xml = {}, "", ""
    for i, (name, rows) in enumerate(sheets.items()):
        member = f"worksheets/sheet{len(sheets) - i}.xml"
        members[member] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i}"/>'
        target = f"/xl/{member}" if i % 2 else member
        rels_xml += f'<Relationship Id="rId{i}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
    if shared_strings:
        members["sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        rels_xml += f'<Relationship Id="s" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    members["workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, xml in sorted(members.items()):
            archive.writestr(f"xl/{member}", xml)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
