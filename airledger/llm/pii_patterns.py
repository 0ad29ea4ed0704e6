"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# Every match of any kind contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
_EMAIL_MATCH_RE = re.compile(_EMAIL)
# The lookbehinds don't affect the results. They avoid retrying at every position in a long run of letters or digits.
_EMAIL_SEARCH_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_matches(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [(kind, *match.span()) for kind in KINDS for match in matches[kind]]


def _find_emails(text: str) -> Iterator[re.Match]:
    pos, last_at_pos = 0, text.rfind("@")
    while pos < last_at_pos and (
        match := _EMAIL_MATCH_RE.match(text, pos) or _EMAIL_SEARCH_RE.search(text, pos)
    ):
        yield match
        pos = match.end()


def _is_valid_octet(digits: str) -> bool:
    return (
        len(significant := digits.lstrip("0")) < 3
        or len(significant) == 3
        and significant <= "255"
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(digits: list[int]) -> bool:
    """Check that there are 14 to 19 digits with a valid Luhn checksum."""
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0
