"""Brute-force reference implementations that compute expected results for the operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    """Return the distinct ``size``-word shingles. A shorter, non-blank text is one shingle."""
    tokens = words(text)
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + size]) for start in starts}


def jaccard(left: set, right: set) -> Fraction:
    """Return the exact Jaccard similarity of two sets, or 0 if both are empty."""
    intersection_size = len(left & right)
    return Fraction(
        intersection_size, max(len(left) + len(right) - intersection_size, 1)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_rows(
    texts: dict[int, str | None], min_similarity: str
) -> list[tuple]:
    """Compare all pairs and return (ID, shingle count, component ID, kept flag) for each text."""
    sets = {key: shingles(text) for key, text in texts.items()}
    threshold = Fraction(min_similarity)
    candidates = (
        pair for pair in combinations(sets, 2) if sets[pair[0]] & sets[pair[1]]
    )
    edges = [(a, b) for a, b in candidates if jaccard(sets[a], sets[b]) >= threshold]
    component_ids = find_connected_components(sets, edges)
    return [
        (key, len(sets[key]), component_ids[key], component_ids[key] == key)
        for key in sets
    ]


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Remove repeated ``length``-byte substrings. Return removed spans and kept bytes per text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(raw: bytes) -> list[int]:
        return [
            hash(raw[start : start + length]) for start in range(len(raw) - length + 1)
        ]

    counts = Counter(digest for raw in encoded_texts for digest in hash_windows(raw))
    results = []
    for raw in encoded_texts:
        mask = bytearray(len(raw))
        for start, digest in enumerate(hash_windows(raw)):
            if counts[digest] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(raw, mask) if not removed))
        )
    return results


def find_repeated_passages(texts: list[str | None], length: int) -> list[list[tuple]]:
    """Return the word spans in each text that are covered by repeated ``length``-word n-grams."""
    tokenized = [(text or "").encode().split() for text in texts]

    def get_ngrams(tokens: list[bytes]) -> list[bytes]:
        return [
            b" ".join(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        ]

    counts = Counter(ngram for tokens in tokenized for ngram in get_ngrams(tokens))
    results = []
    for tokens in tokenized:
        mask = bytearray(len(tokens))
        for start, ngram in enumerate(get_ngrams(tokens)):
            if counts[ngram] > 1:
                mask[start : start + length] = b"\1" * length
        results.append([match.span() for match in re.finditer(b"\1+", mask)])
    return results


def find_pii_by_regex(text: str | None) -> list[tuple[int, int, str]]:
    """Return (start, end, kind) for each PII regex match that passes validation."""

    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number: str) -> bool:
        weighted = (
            str(int(digit) * (1 + index % 2))
            for index, digit in enumerate(number[::-1])
        )
        return sum(map(int, "".join(weighted))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


class TrieModel:
    """Reference PPM model with escape method C and exclusion, evaluated one symbol at a time."""

    def __init__(self, texts: list[str | None], order: int):
        self._order = order
        self._next = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._steps(text):
                for backoff in range(order + 1):
                    self._next[context[backoff:]][symbol] += 1

    def _steps(self, text: str | None) -> list[tuple]:
        symbols = (
            ("start",) * self._order + tuple((text or "").encode().lower()) + ("end",)
        )
        positions = range(self._order, len(symbols))
        return [(symbols[pos - self._order : pos], symbols[pos]) for pos in positions]

    def _probability(self, context: tuple, symbol) -> float:
        probability, excluded = 1.0, set()
        for backoff in range(self._order + 1):
            counts = self._next[context[backoff:]]
            candidates = {
                other: count for other, count in counts.items() if other not in excluded
            }
            total = sum(candidates.values()) + len(candidates)
            if symbol in candidates:
                return probability * candidates[symbol] / total
            probability *= len(candidates) / total if candidates else 1
            excluded.update(candidates)
        return probability / (257 - len(excluded))

    def score(self, text: str | None) -> float:
        """Return the log10 probability of a text."""
        return sum(math.log10(self._probability(*step)) for step in self._steps(text))
