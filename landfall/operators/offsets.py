"""Order, deduplicate and filter records by offset, for both numeric-offset and sharded sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall.functions.records import PARTITION, POSITION_COLUMNS
from landfall.operators.joins import LookupTable
from landfall.sources.local import local_rows

# The last offset read, keyed by topic and partition. Shard IDs and sequence numbers are strings.
Offsets = Mapping[tuple[str, int | str], int | str]


def offset_sort_key(records: DataFrame, column: str = "msg_offset") -> Column:
    """Return a sort key for the offsets in ``column``. String offsets sort by length, then value."""
    if records.schema["msg_offset"].dataType == StringType():
        return F.struct(F.length(column).alias("digits"), F.col(column).alias("text"))
    return F.col(column)


def distinct_messages(records: DataFrame) -> DataFrame:
    """Deduplicate records by position. Select only the needed columns first to reduce the shuffle."""
    return records.dropDuplicates(POSITION_COLUMNS)


def offsets_to_df(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Convert ``offsets`` to rows of topic, partition and ``last_offset``, typed like ``records``."""
    schema = StructType([records.schema[name] for name in POSITION_COLUMNS])
    offsets_df = local_rows(
        records.sparkSession,
        [(*key, offset) for key, offset in offsets.items()],
        schema,
    )
    return offsets_df.withColumnRenamed("msg_offset", "last_offset")


def filter_after_offsets(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Return the records after each partition's stored offset, or all its records if it has none."""
    if not offsets:
        return records
    joined = _build_offsets_lookup(records, offsets).join(
        records, PARTITION, "left", spread="msg_offset"
    )
    is_new = offset_sort_key(records) > offset_sort_key(records, "last_offset")
    return joined.filter(F.col("last_offset").isNull() | is_new).drop("last_offset")


def filter_up_to_offsets(records: DataFrame, offsets: Offsets) -> DataFrame:
    """Return the records at or before the stored offsets: the complement of ``filter_after_offsets``."""
    return _filter_up_to_last_offset(records, _build_offsets_lookup(records, offsets))


def last_offset(records: DataFrame) -> Column:
    """Return an aggregate expression for the highest offset in a group, aliased ``last_offset``."""
    return F.max_by("msg_offset", offset_sort_key(records)).alias("last_offset")


def last_offsets(records: DataFrame) -> Offsets:
    """Collect the highest offset of each partition."""
    rows = records.groupBy(*PARTITION).agg(last_offset(records)).collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def filter_as_of(records: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the records that already existed in the source at ``as_of``.

    Each partition's high watermark is its highest offset in ``history`` with an earlier timestamp.
    """
    high_watermarks = (
        history.filter(F.col("msg_ts") < as_of)
        .groupBy(*PARTITION)
        .agg(last_offset(history))
    )
    return _filter_up_to_last_offset(records, LookupTable(high_watermarks))


def _build_offsets_lookup(records: DataFrame, offsets: Offsets) -> LookupTable:
    return LookupTable(offsets_to_df(records, offsets), len(offsets))


def _filter_up_to_last_offset(
    records: DataFrame, offsets_lookup: LookupTable
) -> DataFrame:
    joined = offsets_lookup.join(records, PARTITION, spread="msg_offset")
    return joined.filter(
        offset_sort_key(records) <= offset_sort_key(records, "last_offset")
    ).drop("last_offset")
