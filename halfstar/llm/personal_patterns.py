"""Detect PII in standard formats that regular expressions and checksums identify unambiguously."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from halfstar.llm.span_tagger import Span


class PiiPattern(NamedTuple):
    """A PII regex whose matches must pass the ``valid`` check.

    ``signs`` is a prefilter: a text containing none of these characters cannot match.
    """

    kind: str
    signs: str
    expression: regex.Pattern
    valid: Callable[[str], bool]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is the Luhn check digit of the preceding digits."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ipv4_address(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card_number(found: str) -> bool:
    return 14 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone_number(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


# (*SKIP) prevents a failed match from being retried within the same long run of characters.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    PiiPattern(
        "ip",
        string.digits,
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    PiiPattern(
        "card",
        string.digits,
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        _is_card_number,
    ),
    PiiPattern(
        "phone", "+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number
    ),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PII_PATTERNS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, dropping invalid ones without retrying."""
    for kind, trigger_chars, pattern, is_valid in PII_PATTERNS:
        if any(char in text for char in trigger_chars):
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
