"""Extract character class, word length and repetition features for each passage of a text.

The features are vocabulary-independent, so a classifier needs few labels and works in any language.
"""

from __future__ import annotations

import string

import numpy as np

from factload.llm.arrays import (
    changes,
    lengths_to_offsets,
    get_row_indices,
    concat_ranges,
    mix64,
)
from factload.llm.attention import Bags
from factload.llm.blocks import TextBlock, Words

PASSAGE_WORDS = 48

# Class 0 covers all other bytes, which mostly belong to non-ASCII characters.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\r",
    "\t",
]
_CHAR_CLASSES += string.punctuation
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_MAX_WORD_LENGTH = 16
N_FEATURES = 2 * _N_CHAR_CLASSES + _MAX_WORD_LENGTH + 5


def extract_passage_features(block: TextBlock) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and featurize them.

    A text with no words produces one passage.
    """
    words = block.words()
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passage_counts)[:-1]
    n_passages = int(passage_counts.sum())
    text_indices = get_row_indices(words.counts)
    passage_indices = passage_offsets[text_indices] + (
        concat_ranges(0, words.counts)
        * passage_counts[text_indices]
        // words.counts[text_indices]
    )
    byte_starts = np.empty(n_passages, np.int64)
    is_first_word = changes(passage_indices)
    byte_starts[passage_indices[is_first_word]] = words.starts[is_first_word]
    byte_starts[passage_offsets] = block.offsets[:-1]
    n_bytes = np.diff(byte_starts, append=len(block.raw))
    n_words = np.bincount(passage_indices, minlength=n_passages)

    char_classes = block.classes(_BYTE_TO_CHAR_CLASS)
    word_lengths = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    repetition_ratios = [
        np.bincount(passage_indices[is_repeated], minlength=n_passages)
        / np.maximum(n_words, 1)
        for is_repeated in _flag_repetitions(words, text_indices, passage_indices)
    ]
    features = [
        _compute_category_ratios(char_classes, n_bytes, _N_CHAR_CLASSES),
        _compute_category_ratios(
            char_classes[words.ends - 1], n_words, _N_CHAR_CLASSES
        ),
        _compute_category_ratios(word_lengths, n_words, _MAX_WORD_LENGTH),
        *repetition_ratios,
        n_words / PASSAGE_WORDS,
        1 / passage_counts.repeat(passage_counts),
    ]
    # The square root stabilizes variance across common and rare features.
    return Bags(np.sqrt(np.column_stack(features), dtype=np.float32), passage_counts)


def _compute_category_ratios(
    values: np.ndarray, group_sizes: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return each category's relative frequency within consecutive groups of ``values``."""
    bin_indices = (
        np.arange(0, len(group_sizes) * n_categories, n_categories).repeat(group_sizes)
        + values
    )
    category_counts = np.bincount(
        bin_indices, minlength=len(group_sizes) * n_categories
    ).reshape(-1, n_categories)
    return category_counts / np.maximum(group_sizes, 1)[:, None]


def _flag_repetitions(
    words: Words, text_indices: np.ndarray, passage_indices: np.ndarray
) -> list[np.ndarray]:
    """Flag consecutive repeats, words repeated in a passage and trigrams repeated in a text."""
    positions = concat_ranges(0, words.counts)
    lag1_hashes, lag2_hashes = (
        np.roll(words.hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigram_hashes = mix64(mix64(lag2_hashes) + lag1_hashes) + words.hashes
    return [
        words.hashes == lag1_hashes,
        _is_duplicated(words.hashes + passage_indices.view(np.uint64)),
        _is_duplicated(trigram_hashes + text_indices.view(np.uint64)),
    ]


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
