"""Exceptions raised by loads and job calls."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame


class LoadError(Exception):
    """Base class for this library's exceptions."""


class SettingsError(LoadError, ValueError):
    """A setting is missing, is out of range or conflicts with another setting."""


class SchemaMismatch(LoadError):
    """A required column is missing, or a column is incompatible with the target schema."""


class TargetChanged(LoadError):
    """A concurrent write modified the target table after the load read it."""


class CallRefused(LoadError):
    """A job call was malformed, so no run was started."""


class UnknownJob(LoadError):
    """No job is registered under the requested name."""


class RejectedKeysError(LoadError):
    """A load was aborted before writing because some keys in the batch were rejected.

    ``keys`` holds all offending keys. It is a DataFrame because there may be billions.
    """

    def __init__(self, message: str, keys: DataFrame, key_count: int):
        super().__init__(message)
        self.keys = keys
        self.key_count = key_count


class AmbiguousMerge(RejectedKeysError):
    """Several batch rows match one target row, so it is unclear which should win."""


class RepeatedNewKeys(RejectedKeysError):
    """The load would insert duplicate natural keys, which its settings do not allow."""


def summarize_error(error: BaseException) -> str:
    """Return a one-line error summary without stack traces or query plans."""
    if isinstance(error, Py4JJavaError):
        root_cause = error.java_exception
        while root_cause.getCause() is not None:
            root_cause = root_cause.getCause()
        message = root_cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
