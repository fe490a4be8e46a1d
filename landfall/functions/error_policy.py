"""Error handling policy by error kind, formatted as ``<category>.<cause>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-retryable categories, errors that cause the message to be skipped, and retry delays.
# Kinds are matched exactly; an unknown or null kind is retried after the default delay.
NON_RETRYABLE_CATEGORIES = ("config.", "serialization.")
SKIPPABLE_CATEGORIES = ("serialization.",)
SKIPPABLE_KINDS = ("kafka.message_parsing", "delta.schema_conversion")
RETRY_DELAYS_MS = {"kafka.": 1000, "delta.": 2000}
DEFAULT_RETRY_DELAY_MS = 5000


def get_retry_delay_ms(kind: str) -> int | None:
    """Return the retry delay in milliseconds, or ``None`` if the error is not retryable."""
    if kind.startswith(NON_RETRYABLE_CATEGORIES):
        return None
    return RETRY_DELAYS_MS.get(kind[: kind.find(".") + 1], DEFAULT_RETRY_DELAY_MS)


def is_retryable(kind: Column) -> Column:
    return ~_error_category(kind).isin(*NON_RETRYABLE_CATEGORIES)


def should_skip_message(kind: Column) -> Column:
    return _error_category(kind).isin(*SKIPPABLE_CATEGORIES) | kind.isin(
        *SKIPPABLE_KINDS
    ).eqNullSafe(True)


def retry_delay_ms(kind: Column) -> Column:
    delays = (
        F.when(_error_category(kind) == category, delay)
        for category, delay in RETRY_DELAYS_MS.items()
    )
    return F.coalesce(*delays, F.lit(DEFAULT_RETRY_DELAY_MS)).cast("long")


def handling(kind: Column) -> Column:
    """Return ``skip``, ``retry`` or ``fail``. Skip takes precedence because retries cannot fix a bad payload."""
    return (
        F.when(should_skip_message(kind), "skip")
        .when(is_retryable(kind), "retry")
        .otherwise("fail")
    )


def _error_category(kind: Column) -> Column:
    """Return the prefix of ``kind`` through its first dot, or an empty string if there is no dot."""
    return F.coalesce(F.left(kind, F.instr(kind, ".")), F.lit(""))
