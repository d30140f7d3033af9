"""Small test corpora. All words, addresses and numbers in them are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu ché ñi grö pla sto dri".split()
COMMON_WORDS = "the of and to in is on a".split()

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key score id size spans bucket slot shard depth part row kept ids length hash a.b"
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with synthetic words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(SYLLABLES, k=4))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "one"),
    (905, "naïve 東京 🙂  \0 end"),
    (None, generate_text(906, 70)),
    (None, None),
    *[(907, generate_text(907, 90))] * 2,
    (908, generate_text(908, 80)),
    (908, generate_text(909, 80)),
    (-(2**63), generate_text(910, 20)),
    (2**63 - 1, generate_text(911, 60_000)),
]


def documents(rows=()) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame with extra columns to catch name clashes."""
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES.split()]
    return (
        make_df("doc_id long, text string", rows)
        .repartition(3)
        .select("*", *extra_cols)
    )
