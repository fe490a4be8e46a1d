"""Repair a raw table using its source records, dead letters or stored payloads.

These jobs operate on tables with the ``RAW_TEXT_FIELDS`` columns. Each job is idempotent and returns
a report of what it did.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named, with_non_inlined_column
from landfall.functions.records import POSITION_COLUMNS
from landfall.functions.strict_json import (
    get_member,
    is_literal_field_match,
    variant_to_text,
    with_json_members,
)
from landfall.maintenance.merge import upsert
from landfall.operators.dead_letters import origin_text
from landfall.operators.delivery import SINK_POSITION_COLUMNS, reconcile_delivery
from landfall.operators.joins import union_by_name
from landfall.operators.layouts import TableLayout
from landfall.operators.offsets import distinct_messages
from landfall.sinks.table import Table
from landfall.workspace import materialize


def repair(table: Table, records: DataFrame, layout: TableLayout) -> DataFrame:
    """Insert missing messages, restore altered ones and remove duplicates.

    A message accepted by ``layout`` is the source of truth for its position. If there is none, the stored row
    with the smallest payload is kept. Messages past a partition's last ingested offset are left for the
    streaming job. Positions are compared by checksum first, so only discrepancies are parsed and shuffled.

    Returns each changed position with its ``treatment``: inserted, replaced or deduplicated.
    """
    snapshot = table.snapshot()
    sink_df = table.read(snapshot)
    has_discrepancy = F.col("verdict").isin("altered", "missing") | (
        F.col("copies") > 1
    )
    discrepancies_df = materialize(
        reconcile_delivery(records, sink_df)
        .filter(has_discrepancy)
        .select(*POSITION_COLUMNS)
    )
    source_df = layout.judge(
        distinct_messages(records.join(discrepancies_df, POSITION_COLUMNS, "left_semi"))
    ).dropna(subset="row")
    existing_df = sink_df.join(
        discrepancies_df.toDF(*SINK_POSITION_COLUMNS),
        SINK_POSITION_COLUMNS,
        "left_semi",
    )
    candidates_df = union_by_name(
        source_df.select("row.*", F.lit(True).alias("is_truth")),
        existing_df.withColumn("is_truth", F.lit(False)),
    )
    is_source = F.col("is_truth")
    row = F.struct(*map(named, sink_df.columns))
    payloads_df = candidates_df.groupBy(*SINK_POSITION_COLUMNS, "payload").agg(
        F.bool_or(is_source).alias("is_truth"),
        F.count_if(~is_source).alias("copies"),
        F.min_by(row, F.struct(~is_source, F.to_json(row))).alias("row"),
    )
    sort_key = F.struct(~is_source, "payload")
    copy_count = F.sum("copies")
    repair_action = (
        F.when(copy_count == 0, "inserted")
        .when(F.min_by("copies", sort_key) == 0, "replaced")
        .when(copy_count > 1, "deduplicated")
    )
    resolved_df = payloads_df.groupBy(*SINK_POSITION_COLUMNS).agg(
        F.min_by("row", sort_key).alias("row"), repair_action.alias("treatment")
    )
    updates_df = materialize(resolved_df.dropna(subset="treatment"))
    upsert(table, snapshot, updates_df.select("row.*"), SINK_POSITION_COLUMNS)
    return updates_df.drop("row")


def rehome(table: Table) -> DataFrame:
    """Move rows whose partition does not match their payload, rewriting only the source partitions.

    Returns the moved rows with corrected partition values, and their previous values in the ``old`` array.
    """
    snapshot = table.snapshot()
    partition_keys = snapshot.partition_by
    moved_df = materialize(
        _with_corrected_partitions(table.read(snapshot), partition_keys).filter(
            F.col("old") != _folder(partition_keys)
        )
    )
    original_df = moved_df.withColumns(
        {key: F.col("old")[i] for i, key in enumerate(partition_keys)}
    )
    if partitions := snapshot.partitioning.folders_of(original_df):
        corrected_df = _with_corrected_partitions(
            table.read(snapshot, partitions), partition_keys
        )
        table.replace_folders(snapshot, partitions, corrected_df.drop("old"))
    return moved_df


def recover_letters(
    table: Table, letters: DataFrame, topic: str, layout: TableLayout, quarantine: Table
) -> DataFrame:
    """Replay dead letters from ``topic`` that ``layout`` now accepts, inserting one row per original position.

    Returns each dead letter's ``outcome``, in order of precedence: ``not_direct`` (its origin is not a message
    in ``topic``), ``already_landed``, ``still_bad``, ``inserted`` (the first valid dead letter for its origin)
    or ``repeat``. Records marked ``not_direct`` or ``still_bad`` are written to ``quarantine``.
    """
    snapshot = table.snapshot()
    origin = F.make_valid_utf8(origin_text())
    origin_position = F.substr(origin, F.lit(len(topic) + 2))
    is_direct = origin.startswith(f"{topic}/") & origin_position.rlike(
        r"\A[0-9]{1,9}/[0-9]{1,18}\z"
    )
    replay_df = distinct_messages(letters).withColumns(
        {
            "letter": F.struct(*letters.columns),
            "topic": F.lit(topic),
            "partition_id": F.when(
                is_direct, F.substring_index(origin_position, "/", 1).try_cast("int")
            ),
            "msg_offset": F.when(
                is_direct, F.substring_index(origin_position, "/", -1).try_cast("long")
            ),
        }
    )
    validated_df = materialize(
        layout.judge(replay_df).select("letter", *POSITION_COLUMNS, "row")
    )
    sink_positions_df = (
        table.read(snapshot).select(*SINK_POSITION_COLUMNS).toDF(*POSITION_COLUMNS)
    )
    dlq_position = F.struct("letter.partition_id", "letter.msg_offset")
    candidates_df = validated_df.dropna(subset="msg_offset").select(
        *POSITION_COLUMNS, F.when(F.col("row").isNotNull(), dlq_position).alias("claim")
    )
    existing_df = sink_positions_df.join(
        candidates_df.select(*POSITION_COLUMNS).distinct(), POSITION_COLUMNS
    ).withColumn("taken", F.lit(True))
    # Materialize so that AQE can split the skewed join when many dead letters share an origin.
    origins_df = materialize(
        union_by_name(candidates_df, existing_df)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("claim").alias("winner"), F.bool_or("taken").alias("taken"))
    )
    outcome = (
        F.when(F.col("msg_offset").isNull(), "not_direct")
        .when(F.col("taken"), "already_landed")
        .when(F.col("row").isNull(), "still_bad")
        .when(F.col("winner") == dlq_position, "inserted")
        .otherwise("repeat")
    )
    outcomes_df = validated_df.join(origins_df, POSITION_COLUMNS, "left").withColumn(
        "outcome", outcome
    )
    _quarantine_once(
        outcomes_df.filter("outcome IN ('not_direct', 'still_bad')").select("letter.*"),
        quarantine,
    )
    recovered_df = outcomes_df.filter("outcome = 'inserted'").select("row.*")
    if not recovered_df.isEmpty():
        table.replace_folders(snapshot, (), recovered_df)
    return outcomes_df.select(
        "letter.partition_id",
        "letter.msg_offset",
        F.col("partition_id").alias("origin_partition"),
        F.col("msg_offset").alias("origin_offset"),
        "outcome",
    )


def _folder(partition_keys: Sequence[str]) -> Column:
    return F.array(*map(named, partition_keys))


def _with_corrected_partitions(
    df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Set the partition columns from each row's payload and add the stored values as ``old``.

    Most payloads pass a literal match against their partition values, so only the rest are parsed.
    """
    matches_partition = reduce(
        and_,
        (
            is_literal_field_match(F.col("payload"), key, named(key))
            for key in partition_keys
        ),
    )
    flagged_df = with_non_inlined_column(
        df, "doubtful", F.when(~matches_partition, F.col("payload"))
    )
    payload_values = F.array(
        *(variant_to_text(get_member(key)) for key in partition_keys)
    )
    parsed_df = with_non_inlined_column(
        with_json_members(flagged_df, F.col("doubtful"), partition_keys),
        "proper",
        payload_values,
    )
    is_complete = reduce(
        and_,
        (F.col("proper")[level].isNotNull() for level in range(len(partition_keys))),
    )
    corrected_values = F.when(is_complete, F.col("proper")).otherwise(
        _folder(partition_keys)
    )
    corrected_df = parsed_df.withColumns(
        {key: corrected_values[i] for i, key in enumerate(partition_keys)}
        | {"old": _folder(partition_keys)}
    )
    return corrected_df.select(*map(named, df.columns), "old")


def _quarantine_once(letters: DataFrame, quarantine: Table) -> None:
    if quarantine.exists():
        letters = letters.join(quarantine.read(), POSITION_COLUMNS, "left_anti")
        if letters.isEmpty():
            return
    quarantine.append(letters)
