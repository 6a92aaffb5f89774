"""Regex-based PII detection for email addresses, IPv4 addresses, payment cards and international phone numbers.

Each kind is matched independently, left to right and without overlap. A match that fails validation is dropped,
and its substrings are not retried. Runtime is linear in the text length, even for long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid pattern matches, sorted by start offset and then in `PATTERN_KINDS` order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each @domain, then scanning backwards for the local part."""
    last_end, last_at_sign = 0, 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        min_start = max(last_end, last_at_sign)
        last_at_sign = domain.start()
        start = min_start + len(
            text[min_start:last_at_sign].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < last_at_sign:
            last_end = domain.end()
            yield Span("email", start, last_end)


def luhn_sum(number: str) -> int:
    """Return the Luhn sum of a digit string. The check digit is valid if the sum is a multiple of ten."""
    return sum(map(int, number[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2]
    )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    number = _NON_DIGITS_RE.sub("", match)
    return 12 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGITS_RE.sub("", match)) <= 15
