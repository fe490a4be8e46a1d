"""Column expressions for record payloads, headers and positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero

PARTITION = ["topic", "partition_id"]
POSITION_COLUMNS = [*PARTITION, "msg_offset"]


def decode_utf8_lossy(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed sequence with one U+FFFD."""
    return F.make_valid_utf8(
        (F.col(raw) if isinstance(raw, str) else raw).cast("string")
    )


def byte_count(value: Column | str = "payload") -> Column:
    """Return the length of a value in bytes, or 0 for null."""
    return null_to_zero(F.octet_length(value))


def digest(value: Column | str) -> Column:
    """Return the SHA-256 digest of the full value, so contents can be compared without shuffling them."""
    return F.unhex(F.sha2(value, 256))


def checksums(value: Column | str) -> list[Column]:
    """Return two independent 64-bit hashes of the full value. Both are null for null input.

    They are much cheaper than a digest for comparing two values, and can be aggregated without a sort.
    """
    return [
        F.when(F.isnotnull(value), F.xxhash64(F.lit(seed), value)) for seed in (1, 2)
    ]


def is_tombstone() -> Column:
    return F.col("payload").isNull()


def header_value(key: Column | str) -> Column:
    """Return the last non-null value of the header ``key``, as bytes."""
    matches = F.filter(
        "headers", lambda h: (h.hdr_key == key) & h.hdr_value.isNotNull()
    )
    return F.try_element_at(matches, F.lit(-1)).hdr_value


def decode_headers() -> Column:
    """Decode headers as text, sorted by key, keeping the last non-null value per key. Never returns null."""
    valid_headers = F.filter(
        "headers", lambda h: h.hdr_key.isNotNull() & h.hdr_value.isNotNull()
    )
    entries = F.transform(
        F.sort_array(F.array_distinct(valid_headers.hdr_key)),
        lambda k: F.struct(
            k.alias("hdr_key"), decode_utf8_lossy(header_value(k)).alias("hdr_value")
        ),
    )
    return F.coalesce(entries, F.array())


def format_position(
    topic: Column | str, partition: Column | str, offset: Column | str
) -> Column:
    """Format a message's position as ``topic/partition/offset``."""
    return F.concat(topic, F.lit("/"), partition, F.lit("/"), offset)


def parse_address(text: Column) -> Column:
    """Parse ``text`` into a position struct; null unless it round-trips exactly through ``format_position``."""
    slash = F.lit("/")
    topic = F.left(
        text, F.length(text) - F.length(F.substring_index(text, "/", -2)) - 1
    )
    partition = F.split_part(text, slash, F.lit(-2)).try_cast("int")
    offset = F.split_part(text, slash, F.lit(-1)).try_cast("long")
    fields = (
        field.alias(name)
        for field, name in zip((topic, partition, offset), POSITION_COLUMNS)
    )
    return F.when(format_position(topic, partition, offset) == text, F.struct(*fields))


def app_id(writer: Column | str, partition: Column | str) -> Column:
    """Build the application id that tracks a writer's progress for one partition in a table's transaction log."""
    return F.concat(writer, F.lit("-"), partition)
