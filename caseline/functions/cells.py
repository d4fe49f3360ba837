"""SQL expression builders that parse CSV cells into typed values.

A cell is missing, valid or malformed. Every ``as_*`` expression returns null for missing and
malformed cells and never raises, so a cell is malformed only when it is present but parses to null.
"""

from __future__ import annotations

from caseline.functions.literals import literals

# Placeholders that publishers use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Counts may carry a zero fraction ("28.0") because publishers export them from float columns.
COUNT = r"-?\d{1,12}(?:\.0+)?"
COORDINATE = r"-?\d{1,3}(?:\.\d+)?"

ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = rf"{ISO_DAY}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_US_DATE = r"\d\d?/\d\d?/\d\d"
_US_TIMESTAMP = r"\d\d?/\d\d?/(?!0000)(?:\d{4}|\d\d) (?:[01]?\d|2[0-3]):[0-5]\d"

# RFC 4180 patterns for a full line and the next field's content. Both expect an appended comma.
_CSV_LINE = r'(?:(?:"(?:[^"]|"")*+"|[^",\r]*+),)++'
_CSV_FIELD = r'\G"?+((?<=")(?:[^"]|"")*+|[^,]*+)"?,'


def matches_pattern(cell: str, pattern: str) -> str:
    """Test the entire cell against a regex. Padding or a trailing newline fails the match."""
    return rf"{cell} RLIKE r'\A(?:{pattern})\z'"


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields, leaving inner quotes escaped. Invalid quoting yields null."""
    terminated = f"concat({line}, ',')"
    return rf"""
        CASE WHEN NOT contains({line}, '"') AND NOT contains({line}, '\r') THEN split({line}, ',')
             WHEN {matches_pattern(terminated, _CSV_LINE)} THEN regexp_extract_all({terminated}, r'{_CSV_FIELD}', 1) END"""


def unescape_quotes(field: str) -> str:
    """Unescape the doubled quotes in a CSV field."""
    return f"""replace({field}, '""', '"')"""


def as_text(cell: str) -> str:
    """Convert missing-value tokens to null, leaving other text untrimmed."""
    return f"if({cell} IN ({literals(MISSING_TOKENS)}), NULL, {cell})"


def as_count(cell: str) -> str:
    """Parse a possibly negative integer of up to twelve digits."""
    return f"if({matches_pattern(cell, COUNT)}, try_cast(substring_index({cell}, '.', 1) AS BIGINT), NULL)"


def as_coordinate(cell: str) -> str:
    """Parse a coordinate in decimal degrees."""
    return f"if({matches_pattern(cell, COORDINATE)}, try_cast({cell} AS DOUBLE), NULL)"


def as_day_of_time(cell: str) -> str:
    """Parse the date from an ISO timestamp or a US timestamp with a two- or four-digit year.

    The format is detected by regex rather than by trying each parser, because Spark's date parser
    throws an expensive exception on every failed attempt.
    """
    us_date_sql = _to_year_first_date(f"substring_index({cell}, ' ', 1)")
    return f"""try_cast(CASE WHEN {matches_pattern(cell, _ISO_TIME)} THEN left({cell}, 10)
                             WHEN {matches_pattern(cell, _US_TIMESTAMP)} THEN {us_date_sql} END AS DATE)"""


def as_day_header(cell: str) -> str:
    """Parse an ``M/d/yy`` column header from a wide-format file as a date."""
    return f"if({matches_pattern(cell, _US_DATE)}, try_cast({_to_year_first_date(cell)} AS DATE), NULL)"


def is_malformed(cell: str, parsed_value: str) -> str:
    """Test whether a cell is present but its ``parsed_value`` is null."""
    return f"({parsed_value} IS NULL AND {as_text(cell)} IS NOT NULL)"


def _to_year_first_date(us_date: str) -> str:
    """Convert ``M/d/yyyy`` to ``yyyy-M-d``, treating two-digit years as 20yy."""
    year = f"lpad(substring_index({us_date}, '/', -1), 4, '20')"
    return f"concat({year}, '-', replace(substring_index({us_date}, '/', 2), '/', '-'))"
