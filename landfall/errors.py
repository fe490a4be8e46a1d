"""Errors raised while configuring and running streams.

An error's ``kind`` determines how a running job handles it; see ``functions.error_policy``.
"""


class IngestError(Exception):
    """Base class for this library's non-retryable errors."""

    kind = "config.invalid"


class ConfigError(IngestError):
    """The settings cannot be loaded or are invalid."""


class SourceUnavailable(IngestError):
    """The topic does not exist or has no partitions, or there is no archive at the path."""


class TableMissing(IngestError):
    """Nothing has been committed at the table's path."""


class TableExists(IngestError):
    """A stream in ``error_if_exists`` mode was started on an existing table."""


class SchemaMismatch(IngestError):
    """The incoming schema or partitioning is incompatible with the target table."""


class OffsetsExpired(IngestError):
    """The table has a record of the writer, but the commit containing its offsets has expired."""


class VerificationFailed(IngestError):
    """A job's verification of its own results failed."""


class StreamError(Exception):
    """A source or sink failure, classified by ``kind`` for the error policy."""

    def __init__(self, kind: str, detail: object) -> None:
        super().__init__(f"{kind}: {detail}")
        self.kind = kind


class ConcurrentWriteError(Exception):
    """Base class for retryable errors caused by a concurrent writer."""

    kind = "delta.write"


class CommitConflict(ConcurrentWriteError):
    """Another writer committed this table version first. The commit can be retried with the same files."""


class StaleWrite(ConcurrentWriteError):
    """Another writer changed the state this write was based on, so it must be recomputed."""
