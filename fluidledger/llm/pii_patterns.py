"""Rule-based PII detection using regex patterns and checksums."""

from __future__ import annotations

import re

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")

# A match only counts if its capture group matched. The first two patterns also consume prefixes
# that don't lead to a full match, which keeps the search linear on very long words.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_DIGIT = re.compile("[0-9]")


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in `text` as integers."""
    return list(map(int, _DIGIT.findall(text)))


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (doubled_sum + sum(digits[::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost matches as (kind, start, end), by kind and then start.

    Kinds are searched independently, so their spans may overlap. Invalid matches are not retried.
    """
    kinds = BASE_KINDS[:1] * ("@" in text) + BASE_KINDS[1:] * bool(_DIGIT.search(text))
    return [
        (kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, candidate: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if kind == "card":
        return 16 <= len(digits := extract_digits(candidate)) <= 19 and passes_luhn(
            digits
        )
    return kind == "email" or 8 <= len(extract_digits(candidate)) <= 15
