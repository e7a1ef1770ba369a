"""Detect PII with regex patterns and validators. Each search is linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """An entity of a given `kind`, from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return email, IP address, card and phone number spans, in that order and then by start.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    if not has_digit(text):
        return spans
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def has_digit(text: str) -> bool:
    """Return whether `text` contains an ASCII digit."""
    return any(digit in text for digit in string.digits)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]+", "", text)


def is_card(text: str) -> bool:
    """Return whether `text` has 16 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, anchoring on the @ to avoid attempting a match at every character."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
