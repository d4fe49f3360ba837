"""Unpack the two formats that Spark SQL cannot decode: gzip streams and XLSX archives.

This is the only Python code that processes feed data. It is feed-agnostic: headers, types and
keys are validated downstream by Spark expressions.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO, Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Cell = tuple[str | None, float | None]
SheetRow = tuple[int, list[tuple[int, Cell]]]

_CELL_TYPE = pa.struct([("text", pa.string()), ("number", pa.float64())])
_ROW_TYPE = pa.struct(
    [("row_no", pa.int32()), ("cells", pa.map_(pa.int32(), _CELL_TYPE))]
)
SHEETS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("rows", pa.list_(_ROW_TYPE))])
)

# Unpacked bodies are many times larger, so flush results after this many input bytes.
_FLUSH_AFTER_BYTES = 1 << 18
_XML_CHUNK_BYTES = 1 << 14

# Exceptions raised by truncated downloads, error pages and malformed archives.
_CORRUPT_FILE_ERRORS = (
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    ElementTree.ParseError,
    zipfile.BadZipFile,
    zlib.error,
)


def unpack_bodies(
    files: DataFrame,
    unpack: Callable[[bytes], Any],
    output_col: str,
    output_type: pa.DataType,
) -> DataFrame:
    """Replace the ``body`` column with ``unpack(body)``, or null if the body is corrupt."""
    passthrough_fields = [field for field in files.schema if field.name != "body"]
    schema = StructType(
        [*passthrough_fields, StructField(output_col, from_arrow_type(output_type))]
    )

    def try_unpack(body: bytes | None) -> Any:
        try:
            return None if body is None else unpack(body)
        except _CORRUPT_FILE_ERRORS:
            return None

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("body")
            results, input_bytes = [], 0
            for rows_read, scalar in enumerate(batch.column("body"), start=1):
                body = scalar.as_py()
                results.append(try_unpack(body))
                input_bytes += len(body or b"")
                if input_bytes >= _FLUSH_AFTER_BYTES or rows_read == batch.num_rows:
                    chunk = passthrough.slice(rows_read - len(results), len(results))
                    yield chunk.append_column(
                        output_col, pa.array(results, output_type)
                    )
                    results, input_bytes = [], 0

    return files.mapInArrow(unpack_batches, schema)


def gunzip_bodies(files: DataFrame, output_col: str) -> DataFrame:
    """Replace gzip bodies with their decompressed bytes."""
    return unpack_bodies(files, gzip.decompress, output_col, pa.binary())


def parse_workbooks(files: DataFrame, only: int | str | None = None) -> DataFrame:
    """Replace XLSX bodies with a ``sheets`` array, in workbook order.

    Each sheet holds its name and non-empty rows; each row holds its row number and a map from
    column number to the cell's text or numeric value. Set ``only`` to a sheet name or zero-based
    index to skip all other sheets without parsing them.
    """
    return unpack_bodies(files, partial(_read_sheets, only=only), "sheets", SHEETS_TYPE)


def _read_sheets(
    body: bytes, only: int | str | None
) -> list[tuple[str, list[SheetRow]]]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        members_by_id, shared_strings = {}, []
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            member = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            )[1:]
            members_by_id[relationship.attrib["Id"]] = member
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item)
                    for item in ElementTree.fromstring(archive.read(member))
                ]
        sheets = []
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        for sheet_index, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            if only in (None, sheet_index, attributes["name"]):
                with archive.open(members_by_id[attributes["id"]]) as xml:
                    sheets.append(
                        (attributes["name"], list(_parse_rows(xml, shared_strings)))
                    )
        return sheets


def _extract_text(item: Element) -> str:
    """Concatenate a string item's text runs, excluding phonetic hints."""
    tag = item.tag.rpartition("}")[0] + "}t"
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    return "".join(part.text or "" for run in runs for part in run.iter(tag))


def _iter_row_elements(xml: IO[bytes]) -> Iterator[Element]:
    """Yield a sheet's row elements, parsing in chunks to avoid holding the full tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_XML_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in document.findall("*/{*}sheetData"):
            # The last row may not be fully parsed yet.
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.findall("*/{*}sheetData/*")


def _parse_rows(xml: IO[bytes], shared_strings: list[str]) -> Iterator[SheetRow]:
    row_no, column_numbers = 0, {}
    for row in _iter_row_elements(xml):
        row_no = _validate_position(int(row.get("r", row_no + 1)))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, col_no = [], 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_numbers:
                column_numbers[letters] = _column_number(letters)
            col_no = column_numbers[letters] if letters else col_no + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if cell_type == "n" and raw_value:
                cells.append((col_no, (None, float(raw_value))))
            elif text := _cell_text(cell, cell_type, raw_value, shared_strings):
                cells.append((col_no, (text, None)))
        if cells:
            yield row_no, cells


def _cell_text(
    cell: Element, cell_type: str, raw_value: str | None, shared_strings: list[str]
) -> str | None:
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell if item.tag.endswith("}is"))
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    if cell_type == "b" and raw_value:
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return _validate_position(number)


def _validate_position(position: int) -> int:
    if not 0 < position < 2**31:
        raise ValueError(f"{position} is no row or column number.")
    return position
