"""Find e-mail addresses, IP addresses, card numbers and phone numbers in a text, in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match of this pattern, so most texts can skip the full scan.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9][ ().0-9-]{5}"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A leftmost match begins at the start of a digit run. The lookbehind avoids retries in a long run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span given as code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalize_identifier(text: str, span: Span) -> str:
    """Return a canonical key for an identifier, ignoring case and digit grouping."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans, matching the domain before the local part to avoid quadratic time."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(undoubled) + sum(x // 10 + x % 10 for x in doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15
