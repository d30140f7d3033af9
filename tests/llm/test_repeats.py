"""Tests for suffix arrays and exact substring deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factload.llm.arrays import lengths_to_offsets
from factload.llm.blocks import TextBlock
from factload.llm.repeats import remove_repeats
from factload.llm.suffix_array import build_suffix_arrays
from tests.llm.brute_force import find_repeated_passages, remove_repeated_substrings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab\xff"), max_size=60).map(bytes)


def assert_matches_brute_force(rows, min_bytes, **options):
    results = remove_repeated_substrings([text for _, text in rows], min_bytes)
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, results)
    ]
    assert_rows_equal(remove_repeats(documents(rows), min_bytes, **options), expected)


def assert_passages_match_brute_force(rows, min_bytes, min_words, **options):
    texts = [text for _, text in rows]
    results = zip(
        rows,
        remove_repeated_substrings(texts, min_bytes),
        find_repeated_passages(texts, min_words),
    )
    expected = [
        (doc_id, len((text or "").encode()), *result, passages)
        for (doc_id, text), result, passages in results
    ]
    assert_rows_equal(
        remove_repeats(documents(rows), min_bytes, passage_words=min_words, **options),
        expected,
    )


@settings(deadline=None)
@given(
    st.lists(
        SMALL_ALPHABET_BYTES | st.binary(max_size=8).map(lambda chunk: chunk * 9),
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    block = TextBlock.of(pa.array(texts, pa.binary()))
    expected = [
        offset + start
        for text, offset in zip(texts, block.offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert build_suffix_arrays(block.data, block.offsets).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 300, 70_000, 2**31 - 1]), max_size=60), max_size=6
    )
)
def test_suffix_arrays_support_int32_symbols(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    symbols = np.array([symbol for text in texts for symbol in text], np.int32)
    assert build_suffix_arrays(symbols, offsets).tolist() == expected


def test_removes_injected_repeats_and_handles_edge_cases(spark):
    passage = generate_text(1, 120)
    ascii_text = generate_text(2, 300).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(seed, 50)} {passage} {generate_text(-seed, 30)}"
            for seed in range(10, 15)
        ),
        f"{generate_text(3, 90)} twice {generate_text(3, 90)}",
        *("<" + ascii_text[:400] + ">", "[" + ascii_text[:400] + "]"),
        *("<" + ascii_text[400:799] + ">", "[" + ascii_text[400:799] + "]"),
        *(ascii_text[800:1200], ascii_text[800:1000], ascii_text[1000:1200]),
        *(ascii_text[1200:1599] + "é", ascii_text[1200:1599] + "è"),
        *("x" * 400, "y" * 401, "ab " * 5000),
    ]
    assert_matches_brute_force([*enumerate(texts), *EDGE_CASE_ROWS], 400)


def test_finds_all_repeats_when_oversized_buckets_are_split(spark):
    rng = random.Random(1)
    chunks = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(12)]
    texts = ["".join(rng.choices(chunks, k=rng.randint(0, 30))) for _ in range(120)]
    assert_matches_brute_force(list(enumerate(texts)), 32, max_bucket_segments=1)


def test_detects_passages_by_word_count_regardless_of_byte_length(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [
        *(
            f"{generate_text(seed, 40)} {' '.join(words[:51])} {generate_text(-seed, 40)}"
            for seed in (1, 2)
        ),
        " \r\n".join(words[:51]),
        *(f"{delimiter} {' '.join(words[100:150])} {delimiter}" for delimiter in "<>"),
        *(" ".join(part) for part in (words[200:251], words[200:225], words[225:251])),
        *("a " * 51, "b " * 52),
    ]
    assert_passages_match_brute_force([*enumerate(texts), *EDGE_CASE_ROWS], 400, 51)


@pytest.mark.parametrize("words", [1, 17])
def test_finds_all_passages_when_oversized_buckets_are_split(spark, words):
    rng = random.Random(2)
    tokens = ["a ", "b ", "a\n", "é  "]
    chunks = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(12)]
    texts = ["".join(rng.choices(chunks, k=rng.randint(0, 20))) for _ in range(120)]
    assert_passages_match_brute_force(
        list(enumerate(texts)), 48, words, max_bucket_segments=1
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_handles_empty_input_and_short_documents(spark, rows):
    assert_matches_brute_force(rows, 400)
