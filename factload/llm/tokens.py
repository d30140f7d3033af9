"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from factload.errors import SettingsError
from factload.llm.arrays import lengths_to_offsets, concat_ranges
from factload.llm.blocks import TextBlock, to_binary_array

TOKEN_ID = np.dtype("<u4")
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_WORD_BYTES = 64

# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# A byte-level vocabulary maps unprintable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file: by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("Give the path of a vocabulary file, or set TOKENIZER_DIR.")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")


class CachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per word.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across the splits.
    Texts are split at positions where that regex is guaranteed to split, and the ids of the
    resulting chunks are cached. For any other kind of tokenizer, a chunk is a whole text.
    """

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        config = json.loads(vocabulary)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._added = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._splits_words = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        word_matches = (
            _PLAIN_WORD.fullmatch(f"{token.decode()}a") for token in self._added
        )
        self._takes_plain_words = self._splits_words and not any(word_matches)
        self._model = self._tokenizer.model

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without adding special tokens."""
        boundaries = self._cuts(block)
        chunks = to_binary_array(block.data, boundaries).dictionary_encode()
        encoded = self._ids_of(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64) // TOKEN_ID.itemsize
        indices = chunks.indices.to_numpy()
        positions = concat_ranges(lengths_to_offsets(sizes)[indices], sizes[indices])
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID)[positions]
        return (
            ids,
            lengths_to_offsets(sizes[indices])[
                np.searchsorted(boundaries, block.offsets)
            ],
        )

    def _cuts(self, block: TextBlock) -> np.ndarray:
        def match_bytes(byte_values: bytes) -> np.ndarray:
            return block.classes(
                bytes(byte in byte_values for byte in range(256)), bool
            )

        data = block.data
        is_boundary = np.zeros(len(block.raw) + 1, bool)
        if self._splits_words:
            is_alnum = match_bytes(_ALPHANUMERIC)
            is_punct = match_bytes(_PUNCTUATION)
            non_space = (data > ord(" ")) & ~match_bytes(_WHITESPACE_LEAD_BYTES)
            is_boundary[:-2] = (data[:-1] == ord(" ")) & non_space[1:]
            is_boundary[1:-1] |= is_alnum[:-1] & is_punct[1:]
            single_newline = (
                (is_alnum | is_punct)[:-2] & (data[1:-1] == ord("\n")) & non_space[2:]
            )
            is_boundary[1:-2] |= single_newline
            is_boundary[2:-1] |= single_newline
            # Added tokens are matched before pre-tokenization, so don't split texts containing one.
            for token in filter(block.raw.__contains__, self._added):
                for start, end in zip(block.offsets, block.offsets[1:]):
                    is_boundary[start:end] &= token not in block.raw[start:end]
        is_boundary[block.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._known) > _MAX_CACHE_ENTRIES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_CACHE_ENTRIES // 2))
        for index in cache_misses:
            chunk = chunks[index]
            ids = self._tokenized(chunk)
            encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(chunk) <= _MAX_CACHED_WORD_BYTES:
                self._known[chunk] = encoded[index]
        return encoded

    def _tokenized(self, chunk: bytes) -> list[int]:
        """Tokenize a chunk. Plain words skip pre-tokenization, which is three times as fast."""
        text = chunk.decode(errors="replace")
        if self._takes_plain_words and _PLAIN_WORD.fullmatch(text):
            byte_level_text = chunk.decode("latin-1").translate(_BYTE_TO_UNICODE)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> CachingEncoder:
    """Return the encoder shared by all tasks in a Python worker."""
    return CachingEncoder(vocabulary)
