"""Jobs for write modes, schema evolution, compression and catalog registration."""

from __future__ import annotations

import math
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.settings import CODECS, ProcessingSettings, WriteMode
from landfall.config.types import declare_field
from landfall.errors import TableExists, VerificationFailed
from landfall.functions.columns import null_to_zero
from landfall.functions.conversions import convert
from landfall.functions.records import POSITION_COLUMNS, byte_count, is_tombstone
from landfall.functions.strict_json import get_member, with_json_members
from landfall.functions.times import utc_day
from landfall.operators.delivery import SINK_POSITION_COLUMNS
from landfall.operators.joins import union_by_name
from landfall.operators.layouts import (
    RAW_TEXT_FIELDS,
    ProjectionLayout,
    extract_field_value,
)
from landfall.operators.offsets import distinct_messages
from landfall.operators.payloads import parse_typed_fields
from landfall.operators.tally import (
    BitmapAggregator,
    max_aggregate,
    least,
    messages,
    total,
)
from landfall.plans import common
from landfall.sinks.catalog import get_table_properties, register_table
from landfall.sources.archive import Archive
from landfall.sources.staging import rate_limited
from landfall.storage import HadoopStore
from landfall.streaming.job import IngestJob, run_concurrently
from landfall.streaming.landing import LandingSink
from landfall.workspace import materialize


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a payments stream against an existing table in each write mode; return outcomes and row counts."""
    archive = Archive(spark, data_dir)
    columns = [field.name for field in RAW_TEXT_FIELDS]
    existing_df = archive.table("landed_rows").select(
        *columns, F.lit(False).alias("is_new")
    )
    field_exprs = (
        extract_field_value(field).alias(field.name) for field in RAW_TEXT_FIELDS
    )
    layout = ProjectionLayout(*field_exprs, F.lit(True).alias("is_new"))

    def ingest_with_mode(mode: WriteMode, stream_df: DataFrame) -> DataFrame:
        table = common.create_temp_table(spark, f"payments-{mode}")
        table.append(existing_df)
        try:
            outcome = IngestJob(
                stream_df, LandingSink(table, layout, "lake-payments", mode=mode)
            ).run_once()
        except TableExists:
            outcome = "refused"
        return table.read().select(
            F.lit(str(mode)).alias("write_mode"),
            F.lit(str(outcome)).alias("outcome"),
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
            F.count_distinct(*SINK_POSITION_COLUMNS).alias("distinct_messages"),
        )

    timestamped_df = (
        archive.records("payments")
        .dropna(subset="msg_ts")
        .select(*common.MESSAGE_COLUMNS, "ts_type")
    )
    with rate_limited(
        timestamped_df, math.ceil(timestamped_df.count() * 0.6)
    ) as stream_df:
        return union_by_name(
            *run_concurrently(
                [partial(ingest_with_mode, mode, stream_df) for mode in WriteMode]
            )
        )


def merge_schema_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append profiles from before and after the 12 March schema change, and return the merged table.

    New columns are rejected unless ``merge_schema`` is enabled. Type changes are rejected even then.
    """
    fields = [
        declare_field("customer_id", "int64"),
        declare_field("tier", "utf8"),
        declare_field("locale", "utf8"),
        declare_field("opt_in", "boolean"),
    ]
    records_df = Archive(spark, data_dir).records("profiles")
    profiles_df = materialize(
        parse_typed_fields(records_df, fields, keep=["msg_ts"]).drop("topic", "misfits")
    )
    string_ids_df = parse_typed_fields(
        records_df, [declare_field("customer_id", "utf8")]
    ).drop("topic", "misfits")
    is_recent = (F.col("msg_ts") >= common.start_of_utc_day("2025-03-12")).eqNullSafe(
        True
    )
    recent_df = profiles_df.filter(is_recent).drop("msg_ts", "tier")

    table = common.create_temp_table(spark, "profiles-typed")
    table.append(profiles_df.filter(~is_recent).drop("msg_ts", "locale", "opt_in"))
    with common.expect_refusal(table):
        table.append(recent_df)
    table.append(recent_df, merge_schema=True)
    with common.expect_refusal(table):
        table.append(string_ids_df, merge_schema=True)
    return table.read()


def overwrite_schema_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw payments table from its own payloads as a typed table partitioned by day.

    This requires an overwrite with ``overwrite_schema``, which is applied in a single commit.
    """
    table = common.create_landed_payments_table(spark, data_dir)
    fields = [declare_field("payment_id", "int64"), declare_field("status", "utf8")]
    typed_df = with_json_members(
        table.read(), F.col("payload"), [field.name for field in fields]
    ).select(
        "kafka_partition",
        "kafka_offset",
        utc_day("kafka_timestamp").alias("kafka_day"),
        *(
            convert(get_member(field.name), field.type).alias(field.name)
            for field in fields
        ),
    )
    for write in (table.append, table.overwrite):
        with common.expect_refusal(table):
            write(typed_df, partition_by=["kafka_day"])
    table.overwrite(typed_df, partition_by=["kafka_day"], overwrite_schema=True)
    return table.read()


def compression_codecs(
    spark: SparkSession, data_dir: str, *, topic: str = "telemetry"
) -> DataFrame:
    """Write a topic with each compression setting and return each table's control totals and size."""
    payloads_df = Archive(spark, data_dir).records(topic).filter(~is_tombstone())
    deduplicated_df = materialize(
        distinct_messages(payloads_df.select(*POSITION_COLUMNS, "payload"))
    )
    settings = {codec: ProcessingSettings(compression_type=codec) for codec in CODECS}
    settings |= {
        "default": ProcessingSettings(),
        "off": ProcessingSettings(enable_compression=False),
    }

    def write_and_measure(
        setting_name: str, processing: ProcessingSettings
    ) -> DataFrame:
        table = common.create_temp_table(
            spark, f"codec-{setting_name}", compression=processing.codec
        )
        table.append(deduplicated_df)
        stored_df = table.read(located=True)
        sample_file = stored_df.select("stored_in.file_path").first()
        codec = sample_file and HadoopStore(spark, table.path).parquet_codec(
            unquote(sample_file.file_path)
        )
        file_size_on_first_row = F.when(
            F.col("stored_in.row_index") == 0, F.col("stored_in.file_size")
        )
        return stored_df.select(
            F.lit(setting_name).alias("setting"),
            F.lit(codec or processing.codec).alias("codec"),
            *common.control_totals(),
            null_to_zero(F.sum(file_size_on_first_row)).alias("stored_bytes"),
        )

    return union_by_name(
        *run_concurrently(
            [partial(write_and_measure, *item) for item in settings.items()]
        )
    )


def register_and_query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed payments as ``raw.payments_raw`` and query per-partition totals by that name."""
    table = common.create_landed_payments_table(spark, data_dir)
    view_name = register_table(table, "raw", "payments-raw")
    initial_properties = get_table_properties(spark, view_name)
    if (
        get_table_properties(spark, register_table(table, "raw", "payments-raw"))
        != initial_properties
    ):
        raise VerificationFailed(f"registering again changed {view_name}")
    aggregator = BitmapAggregator(
        common.PAYMENT_PARTITION_COLUMNS,
        SINK_POSITION_COLUMNS,
        row_count=total(F.lit(1)),
        messages=messages(),
        payload_bytes=total(byte_count()),
        first_ts=least("kafka_timestamp"),
        last_ts=max_aggregate("kafka_timestamp"),
    )
    return aggregator(spark.table(view_name))
