"""Render Python values as SQL literals."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | int | date | datetime) -> str:
    """Render a SQL literal. Datetimes use TIMESTAMP_NTZ, which ignores the session time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value}L"
    # Escape dollar signs too, because Spark substitutes ${...} variables before parsing.
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04X}", value)
    return f"'{escaped}'"


def literals(values: Iterable[str | int | date]) -> str:
    """Render values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
