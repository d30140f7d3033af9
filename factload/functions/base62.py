"""Base-62 encoding of SHA-256 hashes.

Spark has no 256-bit integer type, and implementing the arithmetic in SQL generates a method too
large for the JIT compiler. This step therefore runs in NumPy, vectorized over Arrow batches.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unhex
from pyspark.sql.types import StringType

# Base-62 alphabet, ordered by digit value.
DIGITS = string.digits + string.ascii_lowercase + string.ascii_uppercase

# Number of base-62 digits in the largest 256-bit integer.
FULL_LENGTH = 43

# Each hash is converted from 16 words of 16 bits to 9 groups of 5 digits. Row g of the weight
# matrix holds each word's contribution to group g; all sums stay well below 2 ** 64.
_HASH_BYTES = 32
_WORDS = 16
_GROUPS = 9
_GROUP_DIGITS = 5
_GROUP_BASE = len(DIGITS) ** _GROUP_DIGITS
_RADIX_WEIGHTS = np.array(
    [
        [
            65536**word // _GROUP_BASE**group % _GROUP_BASE
            for word in reversed(range(_WORDS))
        ]
        for group in reversed(range(_GROUPS))
    ],
    dtype=np.uint64,
)


def base62(hex_hash: Column, length: int = FULL_LENGTH) -> Column:
    """Encode a 64-digit hex hash in base 62, strip leading zeros and truncate to ``length``."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def encode(hashes: pa.Array) -> pa.Array:
        count = len(hashes)
        packed = hashes.cast(pa.binary(_HASH_BYTES))
        words = np.frombuffer(
            packed.buffers()[1], ">u2", count * _WORDS, packed.offset * _HASH_BYTES
        ).reshape(count, _WORDS)

        sums = _RADIX_WEIGHTS @ words.astype(np.uint64).T
        for group in range(_GROUPS - 1, 0, -1):
            carry = sums[group] // _GROUP_BASE
            sums[group] -= carry * _GROUP_BASE
            sums[group - 1] += carry

        remaining = sums.astype(np.uint32)
        digits = np.empty((_GROUPS, _GROUP_DIGITS, count), np.uint8)
        for position in reversed(range(_GROUP_DIGITS)):
            quotient = remaining // len(DIGITS)
            digits[:, position] = remaining - quotient * len(DIGITS)
            remaining = quotient

        width = _GROUPS * _GROUP_DIGITS
        chars = (
            digits.reshape(width, count)
            .T.tobytes()
            .translate(DIGITS.encode().ljust(256))
        )
        padded = pa.Array.from_buffers(
            pa.binary(width), count, [None, pa.py_buffer(chars)]
        )
        encoded = pc.utf8_slice_codeunits(
            pc.ascii_ltrim(padded.cast(pa.string()), "0"), 0, length
        )
        return pc.if_else(hashes.is_valid(), encoded, pa.nulls(count, pa.string()))

    return arrow_udf(encode, StringType())(unhex(hex_hash))
