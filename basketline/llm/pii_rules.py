"""Rule-based PII detection using regexes and validation checks."""

import re
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "name")

# The email and IP patterns consume their prefix even when the remainder does not match, so a match
# only counts if it has a `rest` group. Retrying from each character of the prefix would find the
# same matches, but in time quadratic in the prefix length.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}
_REQUIRED_CHARACTER = {"email": "@", "ip": ".", "card": "", "phone": "+"}


class Span(NamedTuple):
    """A labelled half-open range [`start`, `end`), in code points."""

    kind: str
    start: int
    end: int


def in_reading_order(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def rule_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches; invalid ones are not retried."""
    return in_reading_order(
        [
            Span(kind, *match.span())
            for kind, pattern in _PATTERNS.items()
            if _REQUIRED_CHARACTER[kind] in text
            for match in pattern.finditer(text)
            if match["rest"] and _is_valid_match(kind, match[0])
        ]
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in matched_text.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", matched_text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 10 <= len(digits) <= 15
