"""Tests for parsing the XLSX variants that spreadsheet programs write. All workbooks are synthetic."""

from __future__ import annotations

import pytest

from caseline.sources.unpack import parse_workbooks
from tests.support.builders import make_df, make_workbook_from_xml


@pytest.mark.parametrize(
    ("only", "names"), [(0, ["First"]), ("Last", ["Last"]), ("Absent", [])]
)
def test_parses_only_requested_sheets(spark, only, names):
    # The middle sheet is corrupted on purpose.
    row_xml = '<row r="1"><c r="A1"><v>1</v></c></row>'
    body = make_workbook_from_xml({"First": row_xml, "Middle": "<row", "Last": row_xml})
    parsed_df = parse_workbooks(
        make_df(spark, "file_id int, body binary", [(1, body)]), only
    )
    assert [sheet.name for sheet in parsed_df.first().sheets] == names
