"""Surrogate key generation: concatenate the natural key, hash with SHA-256, encode in base 62."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha2

from factload.errors import SettingsError
from factload.functions.base62 import base62
from factload.functions.comparisons import all_of
from factload.functions.names import columns

# Key column separator and default surrogate key length. Persisted keys depend on both values.
KEY_SEPARATOR = "!!@#%*"
DEFAULT_KEY_LENGTH = 16


def is_complete_key(natural_key: Sequence[str]) -> Column:
    """Check whether all key columns are non-null. By default, keys with nulls never match."""
    return all_of(key_col.isNotNull() for key_col in columns(natural_key))


def key_text(natural_key: Sequence[str]) -> Column:
    """Concatenate the key columns in order with ``KEY_SEPARATOR``, skipping nulls."""
    if not natural_key:
        raise SettingsError("A natural key needs at least one column.")
    return concat_ws(KEY_SEPARATOR, *columns(natural_key))


def key_hash(natural_key: Sequence[str]) -> Column:
    """Return the SHA-256 hash of the concatenated key as 64 hex digits."""
    return sha2(key_text(natural_key), 256)


def surrogate_key(
    natural_key: Sequence[str], length: int = DEFAULT_KEY_LENGTH
) -> Column:
    """Return the first ``length`` base-62 digits of the key hash. The result is never null."""
    check_key_length(length)
    return base62(key_hash(natural_key), length)


def check_key_length(length: int) -> None:
    """Raise ``SettingsError`` if the surrogate key length is less than 1."""
    if length < 1:
        raise SettingsError(
            f"A surrogate key needs a length of at least 1, not {length}."
        )
