"""Column name helpers that treat dots, spaces and backticks as literal characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from factload.errors import SchemaMismatch


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the top-level column ``name``."""
    # Use expr because col makes about a dozen JVM calls to record its call site.
    return expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return references to the given top-level columns, in order."""
    return [column(name) for name in as_name_tuple(names)]


def as_name_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    """Normalize ``names`` to a tuple without splitting a single string into characters."""
    return (names,) if isinstance(names, str) else tuple(names)


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, matching case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def require_columns(
    required: Iterable[str], available: Iterable[str], label: str
) -> None:
    """Raise ``SchemaMismatch`` if a required column is missing. ``label`` names the dataset."""
    missing = exclude_names(required, available)
    if missing:
        raise SchemaMismatch(
            f"The {label} has no column {', '.join(dict.fromkeys(missing))}."
        )
