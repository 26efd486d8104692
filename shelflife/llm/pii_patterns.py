"""Regex detection of fixed-format PII: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re

Span = tuple[str, int, int]

# Group 1 captures the match. The fallback alternative consumes the rest of a run in which no match
# can start, which keeps the search linear on very long words or numbers.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])++)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")
_DIGITS = "0123456789"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Per kind: prefilter characters (a match needs at least one), the regex, and a validator.
_PATTERNS_BY_KIND = {
    "email": ("@", _EMAIL, bool),
    "ip": (_DIGITS, _IP, _is_ip),
    "card": (_DIGITS, _CARD, _is_card),
    "phone": ("+", _PHONE, lambda value: 10 <= len(_extract_digits(value)) <= 15),
}
PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches, if valid."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS_BY_KIND.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(match[1])
    ]
