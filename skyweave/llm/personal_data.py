"""Pattern-based detection of personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails validation is discarded,
and the search resumes after it. All searches run in linear time, even on very long texts with no word breaks.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every match of any kind contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_PREFILTER = re.compile(PREFILTER_PATTERN)
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A matched span of text, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def find_personal_data(text: str) -> list[Span]:
    """Return all PII spans, sorted by start offset and then in ``KINDS`` order. Different kinds may overlap."""
    if not _PREFILTER.search(text):
        return []
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then the longest preceding local part that does not overlap an earlier address."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
