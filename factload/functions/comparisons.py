"""Predicate helpers for row comparisons that evaluate to true or false, never null."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def differs(old: Column, new: Column, null_safe: bool = False) -> Column:
    """Check whether two values differ. A change to or from null counts only if ``null_safe``."""
    return ~old.eqNullSafe(new) if null_safe else null_as_false(old != new)
