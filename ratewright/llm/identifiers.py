"""Detect structured PII: email addresses, IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


class IdentifierPattern(NamedTuple):
    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    # Run to skip if `pattern` fails at its start, as it would fail at every later offset too. Keeps the scan linear.
    dead_end: str = "(?!)"


IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        r"[A-Za-z0-9._%+-]+",
    ),
    IdentifierPattern(
        "ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address, r"[0-9]+"
    ),
    IdentifierPattern("card", r"[0-9](?:[ -]?[0-9])+", _passes_luhn),
    IdentifierPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
)


def find_identifiers(texts: pa.Array) -> list[list[Span]]:
    """Return each pattern's leftmost matches that pass validation, per text, ordered by pattern and then position."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern, is_valid, skip_pattern in IDENTIFIER_PATTERNS:
        scanner = re.compile(f"({pattern})|{skip_pattern}")
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        ):
            matches = scanner.finditer(texts[row].as_py())
            spans[row] += [
                Span(kind, *match.span())
                for match in matches
                if match[1] and is_valid(match[1])
            ]
    return spans
