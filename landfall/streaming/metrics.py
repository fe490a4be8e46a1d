"""Ingestion metrics for a landing job."""

from __future__ import annotations

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class IngestCounters:
    """Counts for one batch or for all of a writer's batches.

    They are committed with the rows, so a replayed batch is never counted twice.
    """

    total_messages: int = 0
    successful_messages: int = 0
    failed_messages: int = 0
    bytes_processed: int = 0
    batches_processed: int = 0
    table_writes: int = 0
    offset_commits: int = 0

    @property
    def skipped_messages(self) -> int:
        """The number of tombstones, which are neither written nor rejected."""
        return self.total_messages - self.successful_messages - self.failed_messages

    @property
    def avg_batch_size(self) -> float:
        return (
            self.total_messages / self.batches_processed
            if self.batches_processed
            else 0.0
        )

    def report(self) -> dict[str, float]:
        """Return all counters and derived metrics by name, for logging or a metrics system."""
        derived_metrics = {
            "skipped_messages": self.skipped_messages,
            "avg_batch_size": self.avg_batch_size,
        }
        return asdict(self) | derived_metrics
