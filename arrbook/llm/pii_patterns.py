"""Regex detection of structured PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable

KINDS = ("email", "ip", "card", "phone")

# Every valid match contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_valid_card_number(match: re.Match) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


# The email pattern also consumes local parts with no domain, and the IP pattern only starts at a number's first digit.
# Neither changes the results, but both avoid quadratic rescanning of long runs of letters or digits.
_RULES: tuple[tuple[re.Pattern, Callable[[re.Match], bool], str], ...] = (
    (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
        "@",
    ),
    (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_valid_ipv4, "."),
    (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card_number, ""),
    (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
        "+",
    ),
)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid match. Matches of a kind are leftmost and non-overlapping."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid, required_substring) in zip(KINDS, _RULES)
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
