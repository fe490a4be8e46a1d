"""Retry commits that conflict with a concurrent writer."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from landfall.errors import CommitConflict, ConcurrentWriteError

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExponentialBackoff:
    """Retry policy with up to ``max_retries`` retries and a wait that doubles up to ``max_wait_ms``."""

    max_retries: int = 10
    first_wait_ms: int = 100
    max_wait_ms: int = 60_000
    sleep: Callable[[float], None] = time.sleep

    def run(
        self,
        operation: Callable[[], Result],
        retry_on: type[ConcurrentWriteError] = CommitConflict,
    ) -> Result:
        """Call ``operation``, retrying ``retry_on`` errors. Other errors and the final failure propagate."""
        for attempt in range(self.max_retries):
            try:
                return operation()
            except retry_on as conflict:
                wait_ms = min(self.first_wait_ms << attempt, self.max_wait_ms)
                log.info("%s; trying again in %d ms", conflict, wait_ms)
                self.sleep(wait_ms / 1000)
        return operation()
