"""Regex-based detection of structured PII: emails, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match never starts inside a run of digits; skipping those starts avoids quadratic time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text range in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, in ``PATTERN_KINDS`` order.

    Spans of the same kind never overlap. Substrings of an invalid match are not retried.
    """
    detectors = {
        "ip": (_IP, _is_ip_address),
        "card": (_CARD, _is_card),
        "phone": (_PHONE, _is_phone),
    }
    return list(_find_emails(text)) + [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each domain to keep time linear even on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
