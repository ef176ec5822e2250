"""Detect unobfuscated e-mail addresses, IP addresses, card numbers and phone numbers.

Matches of each PII type are leftmost and non-overlapping. A match that fails validation is dropped
without retrying its substrings. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans by matching the domain, then scanning backwards for the local part.

    This avoids attempting a local-part match at every character.
    """
    last_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", found)) <= 15


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return the type, start and end of each match, in ``PII_TYPES`` order and then by start."""
    spans = [("email", *span) for span in _find_emails(text)]
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for pii_type, pattern, is_valid in numeric_rules:
        spans += [
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
