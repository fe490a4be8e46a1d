"""Kafka source built on Spark's connector (``spark-sql-kafka-0-10``) and its bundled Kafka client."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.settings import ProcessingSettings, SourceSettings
from landfall.errors import ConfigError, SourceUnavailable, StreamError
from landfall.operators.offsets import Offsets

# JAAS login modules for the SASL mechanisms that use a username and password.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
# The connector's sentinel values for a partition's earliest and latest offsets.
RESET_OFFSETS = {"earliest": -2, "latest": -1}
# Large Kafka partitions are split into tasks of at most this many records.
RECORDS_PER_TASK = 1_000_000


def build_client_properties(source: SourceSettings) -> dict[str, str]:
    """Build the Kafka connection properties (servers, TLS and SASL). The result may contain a password."""
    properties = {
        "bootstrap.servers": source.bootstrap_servers,
        "security.protocol": source.security_protocol
        and source.security_protocol.upper(),
        "sasl.mechanism": source.sasl_mechanisms,
    }
    if source.sasl_username is not None:
        mechanism = source.sasl_mechanisms or "PLAIN"
        if mechanism not in LOGIN_MODULES:
            raise ConfigError(
                f"SASL mechanism {mechanism} takes no user name and password"
            )
        login = f"username={_quote_jaas_value(source.sasl_username)} password={_quote_jaas_value(source.sasl_password)}"
        properties["sasl.mechanism"] = mechanism
        properties["sasl.jaas.config"] = f"{LOGIN_MODULES[mechanism]} required {login};"
    if source.ssl_ca_location:
        properties["ssl.truststore.type"] = "PEM"
        properties["ssl.truststore.location"] = source.ssl_ca_location
    return _stringify_non_null(properties)


def build_reader_options(source: SourceSettings) -> dict[str, str]:
    """Build the connector options for reading the topic.

    Spark assigns offset ranges itself and never joins the consumer group, so the stored offsets
    can be committed to the group separately.
    """
    consumer_properties = build_client_properties(source) | {
        "session.timeout.ms": source.session_timeout_ms,
        "heartbeat.interval.ms": source.heartbeat_interval_ms,
        "max.poll.records": source.max_poll_records,
        "isolation.level": "read_committed",
    }
    return _add_kafka_prefix(consumer_properties) | {
        "subscribe": source.topic,
        "groupIdPrefix": source.consumer_group,
        "includeHeaders": "true",
        "maxRecordsPerPartition": str(RECORDS_PER_TASK),
    }


def build_bounded_read_options(
    source: SourceSettings, ranges: Mapping[int, range]
) -> dict[str, str]:
    """Build the connector options for a batch read of the given offset range in each partition."""
    bounds = {
        "assign": list(ranges),
        "startingOffsets": {
            partition: offsets.start for partition, offsets in ranges.items()
        },
        "endingOffsets": {
            partition: offsets.stop for partition, offsets in ranges.items()
        },
    }
    options = build_reader_options(source)
    del options["subscribe"]
    return options | {
        name: json.dumps({source.topic: bound}) for name, bound in bounds.items()
    }


def build_admission_options(processing: ProcessingSettings) -> dict[str, str]:
    """Build options that delay a micro-batch until it reaches a minimum size or timeout, and cap its size."""
    return {
        "minOffsetsPerTrigger": str(processing.batch_size),
        "maxTriggerDelay": f"{processing.batch_timeout_ms}ms",
        "maxOffsetsPerTrigger": str(processing.max_batch_size),
    }


def resolve_starting_offsets(
    source: SourceSettings,
    available: Mapping[int, range],
    stored: Offsets,
    committed: Mapping[int, int],
) -> str:
    """Return the ``startingOffsets`` JSON for a query that has no checkpoint.

    Each partition starts after the table's stored offset, falling back to the consumer group's
    committed offset and then to ``auto_offset_reset``. The committed offset is used only if it is
    within the partition's ``available`` range. The stored offset is always used, so that Spark
    reports messages that expired before they were read.
    """

    def resolve_offset(partition: int, offsets: range) -> int:
        if (source.topic, partition) in stored:
            return stored[source.topic, partition] + 1
        if offsets.start <= committed.get(partition, -1) <= offsets.stop:
            return committed[partition]
        return RESET_OFFSETS[source.auto_offset_reset]

    return json.dumps(
        {
            source.topic: {
                part: resolve_offset(part, available[part])
                for part in sorted(available)
            }
        }
    )


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to this library's record schema."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.when(F.unix_millis("timestamp") != -1, F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
        _cast_headers("hdr_key", "hdr_value"),
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map messages to the columns that the Kafka sink expects."""
    key = F.col("msg_key").alias("key")
    value = F.col("payload").alias("value")
    return messages.select(key, value, _cast_headers("key", "value"))


def send(messages: DataFrame, broker: SourceSettings, topic: str) -> None:
    """Write messages to a topic on a source's broker, with at-least-once delivery."""
    options = _add_kafka_prefix(build_client_properties(broker))
    to_kafka_columns(messages).write.format("kafka").options(
        **options, topic=topic
    ).save()


class KafkaSource:
    """A ``Source`` that reads a Kafka topic and commits the table's offsets to the consumer group."""

    in_order = True

    def __init__(self, spark: SparkSession, source: SourceSettings) -> None:
        self._spark = spark
        self._source = source

    def check(self) -> dict:
        return {"partitions": sorted(self.partitions())}

    def stream(
        self, processing: ProcessingSettings, stored_offsets: Offsets
    ) -> DataFrame:
        """Stream the topic's records, resuming after the table's ``stored_offsets``."""
        starting_offsets = resolve_starting_offsets(
            self._source, self.held(), stored_offsets, self.committed()
        )
        options = build_reader_options(self._source) | build_admission_options(
            processing
        )
        reader = self._spark.readStream.format("kafka").options(
            **options, startingOffsets=starting_offsets
        )
        return from_kafka_columns(reader.load())

    def last_offsets(self) -> Offsets:
        return {
            (self._source.topic, part): offsets[-1]
            for part, offsets in self.held().items()
            if offsets
        }

    def skipped_at_start(self) -> Offsets:
        """Return no offsets, since the connector applies the offset reset policy itself."""
        return {}

    def pull(self, ranges: Mapping[int, range]) -> DataFrame:
        """Read the given offset range of each partition as a batch DataFrame."""
        options = build_bounded_read_options(self._source, ranges)
        return from_kafka_columns(
            self._spark.read.format("kafka").options(**options).load()
        )

    def partitions(self) -> list[int]:
        """Return the topic's partition IDs. Also serves as a health check by raising if there are none."""
        topic = self._source.topic
        with self._admin("kafka.health_check") as admin:
            description = admin.describeTopics([topic]).allTopicNames().get()[topic]
            partitions = [info.partition() for info in description.partitions()]
        if not partitions:
            raise SourceUnavailable(f"topic {topic} has no partitions")
        return partitions

    def held(self) -> dict[int, range]:
        """Return the offset range available on the broker for each partition."""
        kafka = self._spark._jvm.org.apache.kafka
        topic_partitions = [
            kafka.common.TopicPartition(self._source.topic, part)
            for part in self.partitions()
        ]
        specs = (
            kafka.clients.admin.OffsetSpec.earliest(),
            kafka.clients.admin.OffsetSpec.latest(),
        )
        with self._admin("kafka.consumption") as admin:
            starts, ends = (
                admin.listOffsets(dict.fromkeys(topic_partitions, spec)).all().get()
                for spec in specs
            )
            return {
                tp.partition(): range(starts[tp].offset(), ends[tp].offset())
                for tp in topic_partitions
            }

    def committed(self) -> dict[int, int]:
        """Return the consumer group's committed offset (the next one to read) for each partition."""
        with self._admin("kafka.consumption") as admin:
            group_offsets = admin.listConsumerGroupOffsets(self._source.consumer_group)
            return {
                tp.partition(): commit.offset()
                for tp, commit in group_offsets.partitionsToOffsetAndMetadata()
                .get()
                .items()
                if tp.topic() == self._source.topic and commit is not None
            }

    def commit(self, stored_offsets: Offsets) -> None:
        """Commit the table's offsets to the consumer group so that lag monitors can see them."""
        kafka = self._spark._jvm.org.apache.kafka
        offsets = {
            kafka.common.TopicPartition(*tp): kafka.clients.consumer.OffsetAndMetadata(
                last_offset + 1
            )
            for tp, last_offset in stored_offsets.items()
            if tp[0] == self._source.topic
        }
        if offsets:
            with self._admin("kafka.offset_commit") as admin:
                admin.alterConsumerGroupOffsets(
                    self._source.consumer_group, offsets
                ).all().get()

    @contextmanager
    def _admin(self, fault_kind: str) -> Iterator:
        client_class = self._spark._jvm.org.apache.kafka.clients.admin.AdminClient
        try:
            with classified("kafka.consumer_creation"):
                admin = client_class.create(build_client_properties(self._source))
        except TypeError as error:
            raise ConfigError(
                "a kafka source needs spark-sql-kafka-0-10 on the class path"
            ) from error
        with closing(admin), classified(fault_kind):
            yield admin


@contextmanager
def classified(fault_kind: str) -> Iterator[None]:
    """Re-raise Kafka client errors as a ``StreamError`` of ``fault_kind``.

    Non-retryable errors are raised as ``SourceUnavailable`` or ``ConfigError`` instead.
    """
    try:
        yield
    except Py4JJavaError as error:
        detail = str(error.java_exception)
        if "UnknownTopicOrPartitionException" in detail:
            raise SourceUnavailable(detail) from error
        if re.search(r"(Authentication|Authorization)Exception", detail):
            raise ConfigError(detail) from error
        raise StreamError(fault_kind, detail) from error


def _cast_headers(key_field: str, value_field: str) -> Column:
    return F.col("headers").cast(
        f"array<struct<{key_field}: string, {value_field}: binary>>"
    )


def _stringify_non_null(properties: Mapping[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in properties.items() if value is not None}


def _add_kafka_prefix(properties: Mapping[str, object]) -> dict[str, str]:
    return {
        f"kafka.{name}": value
        for name, value in _stringify_non_null(properties).items()
    }


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
