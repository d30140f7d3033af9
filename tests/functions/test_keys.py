"""Tests for key serialization, hashing and surrogate key generation."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from factload import SettingsError
from factload.functions.base62 import base62
from factload.functions.keys import is_complete_key, key_text, surrogate_key
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    hex_to_base62,
    compute_expected_key,
)

pytestmark = pytest.mark.usefixtures("spark")

KNOWN_KEYS = [
    ("a", None, "M2wFVNEmDX1opXFX"),
    (None, "a", "M2wFVNEmDX1opXFX"),
    ("a", "b", "AMpncvpAcGKveNTn"),
    ("a!!@#%*b", None, "AMpncvpAcGKveNTn"),
    ("b", "a", "n4x9O56thTMp11Gq"),
    ("a", "", "1zNcy0otROCxOT4P"),
    ("1", "x", "fcoSmTXIHd1XjRYd"),
    (None, None, "RZwTDmWjELXeEmME"),
]


def test_surrogate_keys_match_previously_stored_values():
    df = make_df("a string, b string, expected string", KNOWN_KEYS)
    assert_rows_equal(df.select("a", "b", surrogate_key(["a", "b"])), KNOWN_KEYS)


def test_length_truncates_key_to_prefix():
    full_key = "M2wFVNEmDX1opXFXKYMsbTv6wtlFLKv406fP1Io9PHd"
    keys_df = make_df("a string", [("a",)]).select(
        [surrogate_key("a", n) for n in (1, 8, 43, 99)]
    )
    assert_rows_equal(keys_df, [(full_key[:1], full_key[:8], full_key, full_key)])


@pytest.mark.parametrize("key, length", [(["a"], 0), (["a"], -3), ([], 16)])
def test_rejects_empty_key_or_non_positive_length(key, length):
    with pytest.raises(SettingsError):
        surrogate_key(key, length)


def test_base62_is_exact_at_power_boundaries_and_across_arrow_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    powers = [62**exponent for exponent in range(43)] + [
        2**bit for bit in range(0, 256, 16)
    ]
    numbers = [power + delta for power in powers for delta in (-1, 0, 1)]
    numbers += [2**256 - 1, *(rng.getrandbits(256) for _ in range(500))]
    hashes = [f"{number:064x}" for number in numbers]

    df = make_df("hash string", [(digest,) for digest in [None, *hashes]]).coalesce(2)
    expected = [(None, None), *((digest, hex_to_base62(digest)) for digest in hashes)]
    assert_rows_equal(df.select("hash", base62(col("hash"))), expected)


def test_text_is_hashed_without_truncation_or_normalization():
    texts = ["café", "café", " a", "A", "\n", "\U0001f600", "x" * 50_000 + "y"]
    df = make_df("text string", [(text,) for text in texts])
    assert_rows_equal(
        df.select(surrogate_key("text")),
        [(compute_expected_key(text),) for text in texts],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_key_text_is_independent_of_session_time_zone(configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = make_df(
        "id bigint, day date, amount decimal(12,2), at timestamp_ntz, flag boolean",
        [
            (
                -7,
                date(2025, 3, 9),
                Decimal("0.5"),
                datetime(2025, 3, 9, 2, 30, 0, 250_000),
                True,
            )
        ],
    )
    parts = df.select(key_text(df.columns)).first()[0].split("!!@#%*")
    assert parts == ["-7", "2025-03-09", "0.50", "2025-03-09 02:30:00.25", "true"]


def test_complete_key_requires_non_null_columns():
    df = make_df("a string, b int", [("", 0), (None, 1), ("x", None)])
    assert_rows_equal(df.where(is_complete_key(["a", "b"])), [("", 0)])


def test_surrogate_key_uses_vectorized_udf(spark):
    plan = get_executed_plan(spark.range(3).select(surrogate_key("id")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
