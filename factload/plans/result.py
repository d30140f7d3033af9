"""What a load reports: its counts when it succeeds, and the cause when it fails."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import ParamSpec

from factload.errors import summarize_error
from factload.plans.progress import Progress
from factload.sinks.table import Table, Written

logger = logging.getLogger("factload.loads")

Arguments = ParamSpec("Arguments")


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load that succeeded.

    Attributes:
        target: The table that was loaded; ``target.read()`` gives its rows.
        batch_rows: Rows that the load considered.
        wrote: Whether the load changed the table at all.
        inserted_rows: Batch rows that were added.
        updated_rows: Stored rows that took new values.
        unchanged_rows: Stored rows that a merge compared with a batch row and left as they were.
        deleted_rows: Stored rows that a partial reload or a repair removed.
    """

    target: Table
    batch_rows: int
    wrote: bool
    inserted_rows: int = 0
    updated_rows: int = 0
    unchanged_rows: int = 0
    deleted_rows: int = 0

    @classmethod
    def of(cls, target: Table, batch_rows: int, written: Written) -> LoadResult:
        """The result of a load that ended in the given write."""
        return cls(target, batch_rows, written.changed_anything, **asdict(written))

    @property
    def merged_rows(self) -> int:
        """Rows that were inserted or updated."""
        return self.inserted_rows + self.updated_rows

    def __str__(self) -> str:
        if not self.wrote:
            return f"no new records for {self.target.name} among {self.batch_rows} batch rows"
        return (
            f"{self.merged_rows} rows merged into {self.target.name} from {self.batch_rows} batch "
            f"rows: {self.inserted_rows} inserted, {self.updated_rows} updated, "
            f"{self.unchanged_rows} unchanged, {self.deleted_rows} deleted"
        )


def reported(load: Callable[Arguments, LoadResult]) -> Callable[Arguments, LoadResult]:
    """Log a load's counts, or the cause and stage of its failure. The error is passed on."""

    @functools.wraps(load)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> LoadResult:
        progress = Progress()
        try:
            with progress.following():
                result = load(*args, **kwargs)
        except Exception as error:
            cause = f"{summarize_error(error)} (stage: {progress.stage})"
            logger.error("%s failed: %s", load.__name__, cause)
            raise
        logger.info("%s succeeded: %s", load.__name__, result)
        return result

    return run
