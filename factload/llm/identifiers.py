"""Detect PII by its format and extract other tokens that may be identifiers."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# Credentials have no fixed format, so detection is seeded from explicitly labelled values.
CREDENTIAL_PATTERNS = [
    f"{name} {separator} <code>"
    for name in ("api_key", "password", "secret", "token")
    for separator in "=:"
]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Match a maximal run of identifier or address characters containing a digit or an at sign. Tokens
# that start with a number may also contain the spaces and parentheses used in number formatting.
_CANDIDATE = re.compile(
    r"(?<![\w@.+-])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])++|(?:[^\W0-9]|[.+-])*+[0-9@])"
    r"[\w@.+-]*+"
)
# Formatted numbers never use twelve-digit groups, so a space next to one separates two numbers.
_NUMBER_BREAK = re.compile(r"(?<=[0-9]{12})[ .]* | +(?=[0-9]{12})")
_CANDIDATE_LENGTHS = range(6, 129)
_CONTEXT_TOKEN = re.compile(r"""\w+|[^\w\s"']""")
_CONTEXT_WINDOW_CHARS = 48
_DIGITS_TO_NINE = str.maketrans(string.digits, "9" * 10)


class Mention(NamedTuple):
    """A text span in code point offsets, with its PII type if the format alone identifies it."""

    start: int
    end: int
    kind: str | None


def recognised(text: str) -> list[Mention]:
    """Return validated PII mentions, sorted by start offset and then in ``PII_TYPES`` order.

    Each type is matched left to right without overlaps. Matches that fail validation are dropped,
    and their substrings are not retried. Runs in linear time on any input.
    """
    mentions = [Mention(start, end, "email") for start, end in _find_email_spans(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for pii_type, regex, is_valid in detectors:
        mentions += [
            Mention(*match.span(), pii_type)
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(mentions, key=lambda mention: mention.start)


def find_mentions(text: str) -> list[Mention]:
    """Return ``recognised`` mentions plus non-overlapping candidates with a digit or an at sign."""
    mentions = recognised(text)
    starts = [mention.start for mention in mentions]
    max_ends = list(accumulate((mention.end for mention in mentions), max, initial=0))
    for start, end in _candidates(text):
        if (
            end - start in _CANDIDATE_LENGTHS
            and max_ends[bisect_left(starts, end)] <= start
        ):
            mentions.append(Mention(start, end, None))
    return mentions


def detect_pii_type(value: str) -> str | None:
    """Return the PII type that matches the entire ``value``, or None if there is none."""
    return next(
        (
            pii_type
            for start, end, pii_type in recognised(value)
            if end - start == len(value)
        ),
        None,
    )


def patterns(text: str, mention: Mention) -> list[str]:
    """Build lexical patterns from a mention's token shape and its surrounding context tokens."""

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(context.lower().translate(_DIGITS_TO_NINE))

    start, end, _ = mention
    left = tokenize(text[max(start - _CONTEXT_WINDOW_CHARS, 0) : start])
    right = tokenize(text[end : end + _CONTEXT_WINDOW_CHARS])
    shape = _get_token_shape(text[start:end])
    return [
        " ".join([*left[len(left) - num_left :], shape, *right[:num_right]])
        for num_left, num_right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if num_left <= len(left) and num_right <= len(right)
    ]


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        separators = list(_NUMBER_BREAK.finditer(text, *match.span()))
        starts = [match.start(), *(sep.end() for sep in separators)]
        for start, end in zip(
            starts, [*(sep.start() for sep in separators), match.end()]
        ):
            yield start, start + len(text[start:end].rstrip(".+-"))


def _get_token_shape(value: str) -> str:
    if "@" in value:
        return "<address>"
    return "<code>" if any(map(str.isalpha, value)) else "<number>"


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first to avoid a quadratic scan for the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
