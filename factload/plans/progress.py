"""Load stages and progress reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

logger = logging.getLogger("factload.loads")

# Stages: query the source, filter out existing keys, add surrogate keys, then write or skip.
QUERY = "query"
FILTER = "filter"
KEYS = "keys"
WRITE = "write"
NOTHING_NEW = "nothing_new"


class Progress:
    """Records the latest ``stage`` of the tracked loads and notifies a listener of each stage."""

    def __init__(self, listener: Callable[[str, str], object] | None = None):
        self.stage, self._listener = "start", listener

    @contextmanager
    def following(self) -> Iterator[None]:
        """Track the loads that the current thread runs within the ``with`` block."""
        token = _active_trackers.set((*_active_trackers.get(), self))
        try:
            yield
        finally:
            _active_trackers.reset(token)

    def note(self, stage: str, message: str) -> None:
        """Record that a load has reached ``stage`` and notify the listener, if any."""
        self.stage = stage
        if self._listener:
            self._listener(stage, message)


_active_trackers: ContextVar[tuple[Progress, ...]] = ContextVar("followers", default=())


def reach(stage: str, message: str) -> None:
    """Log the start of ``stage`` for the current load and notify the active trackers."""
    logger.info("%s: %s", stage, message)
    for tracker in _active_trackers.get():
        tracker.note(stage, message)
