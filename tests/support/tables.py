"""Helpers for reading and writing archived tables as Python rows and comparing results."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources.archive import SCHEMAS

NOON = datetime(2025, 3, 5, 12, tzinfo=UTC)


class Tables:
    """Reader for the Parquet tables in a directory."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def rows(self, name: str) -> list[SimpleNamespace]:
        return _read(self.folder / f"{name}.parquet")

    def messages(self, *topics: str) -> list[SimpleNamespace]:
        """Return Kafka records deduplicated and sorted by topic, partition and offset."""
        records = (
            r for r in self.rows("kafka_records") if not topics or r.topic in topics
        )
        return [
            record for _, record in sorted({position(r): r for r in records}.items())
        ]

    def query(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(statement).to_arrow_table()


def position(record: SimpleNamespace) -> tuple[str, int, int]:
    return record.topic, record.partition_id, record.msg_offset


def group_by(
    items: Iterable, key: Callable[[object], Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def record(offset: int, payload: bytes | None = b"{}", **columns: object) -> dict:
    """Build a ``kafka_records`` row, overriding the defaults with ``columns``."""
    defaults = {"topic": "events", "partition_id": 0, "msg_ts": NOON, "ts_type": 0}
    return defaults | {"msg_offset": offset, "payload": payload} | columns


def to_arrow(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of table ``name``; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def to_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], name: str = "kafka_records"
) -> DataFrame:
    return spark.createDataFrame(to_arrow(name, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> Tables:
    """Write every archive table as Parquet; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return Tables(folder)


def named_rows(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(vars(row).values()) for row in named_rows(result)]


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = Counter(map(_to_hashable, to_tuples(actual)))
    expected_rows = Counter(map(_to_hashable, expected))
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        samples = (
            f"{len(rows)}, such as {sorted(rows, key=repr)[:3]!r:.900}"
            for rows in (extra, missing)
        )
        raise AssertionError("surplus rows: {}\nlacking rows: {}".format(*samples))


@cache
def _read(path: Path) -> list[SimpleNamespace]:
    return named_rows(pq.read_table(path))


def _to_hashable(value: object) -> Hashable:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.14g}") if isinstance(value, float) else value
