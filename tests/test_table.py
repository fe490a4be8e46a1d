"""Commits, schemas, partitioning and catalog registration of a Parquet table."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from functools import partial
from itertools import repeat

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import (
    CommitConflict,
    ConfigError,
    SchemaMismatch,
    StaleWrite,
    TableMissing,
)
from landfall.maintenance.compaction import get_partition_file_stats
from landfall.plans.drills.faults import (
    FaultInjectingTable,
    SimulatedCrash,
    crash,
    rival_commit,
)
from landfall.sinks.catalog import (
    CONFIGURED_NAME_PROPERTY,
    get_table_properties,
    register_table,
)
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.schemas import schema_after_append
from landfall.sinks.snapshot import OffsetUpdate, WriterProgress
from landfall.sinks.table import Table
from landfall.sources.local import local_rows
from landfall.storage import HadoopStore, configure_s3_path
from landfall.streaming.job import run_concurrently
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, named_rows

PARTITION = ("events", 0)
EDGE_CASE_VALUES = [
    None,
    "",
    " a",
    "036",
    "a/b=c",
    "%41",
    "~x",
    "..",
    "é",
    "a\0b",
    "x" * 500,
    "{*}",
    "it's",
]


@pytest.fixture
def rows(spark):
    return lambda *values, schema="n int, zone string": local_rows(
        spark, values, schema
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(TableMissing):
        table.read()


def test_rows_and_offsets_are_committed_atomically(spark, table, rows):
    table.append(rows((1, "a")), advance=OffsetUpdate("w", {}, {PARTITION: 1}))
    offset_update = OffsetUpdate("w", {PARTITION: 1}, {PARTITION: 2})
    with pytest.raises(SimulatedCrash):
        FaultInjectingTable(spark, table.path, [crash]).append(
            rows((2, "a")), advance=offset_update
        )
    assert (table.read().count(), table.progress("w").offsets) == (1, {PARTITION: 1})
    table.append(rows((2, "a")), advance=offset_update)
    assert (table.read().count(), Table(spark, table.path).progress("w").offsets) == (
        2,
        {PARTITION: 2},
    )


def test_stale_writer_with_same_name_is_fenced(table, rows):
    table.append(rows((1, "a")), advance=OffsetUpdate("w", {}, {PARTITION: 5}))
    with pytest.raises(StaleWrite):
        table.append(rows((1, "a")), advance=OffsetUpdate("w", {}, {PARTITION: 5}))
    assert table.read().count() == 1


def test_sequence_numbers_compare_numerically_and_never_decrease():
    shard = ("stream", "shard-1")
    progress = WriterProgress({shard: "99"}).advanced(
        OffsetUpdate("w", {shard: "99"}, {shard: "100"})
    )
    assert progress.advanced(
        OffsetUpdate("w", {shard: "100"}, {shard: "98"})
    ).offsets == {shard: "100"}


def test_commit_conflicts_are_retried_with_capped_exponential_backoff(
    spark, table, rows
):
    table.append(rows((1, "a")))
    delays = []
    backoff = ExponentialBackoff(max_retries=4, max_wait_ms=500, sleep=delays.append)
    with pytest.raises(CommitConflict):
        FaultInjectingTable(
            spark, table.path, repeat(rival_commit), backoff=backoff
        ).append(rows((2, "a")))
    assert delays == [0.1, 0.2, 0.4, 0.5]
    assert_same_rows(table.read(), [(1, "a")])


def test_concurrent_appends_all_commit(spark, table, rows):
    run_concurrently(
        [partial(Table(spark, table.path).append, rows((n, "a"))) for n in range(6)]
    )
    assert table.snapshot().version == 6
    assert_same_rows(table.read(), [(n, "a") for n in range(6)])


def test_partition_values_round_trip_by_path_and_catalog_name(spark, table, rows):
    expected = list(enumerate([*EDGE_CASE_VALUES, "__HIVE_DEFAULT_PARTITION__"]))
    table.append(rows(*expected), partition_by=["zone"])
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.table(register_table(table, "tests", "awkward")), expected)


def test_filter_on_partition_column_prunes_partitions(table, rows):
    table.append(rows((1, "north"), (2, "south")), partition_by=["zone"])
    filters = re.findall(
        r"PartitionFilters: .*", get_query_plan(table.read().filter("zone = 'north'"))
    )
    assert "= north" in filters[0]


def test_time_travel_reads_earlier_versions(table, rows):
    before_creation = datetime.now(UTC)
    first_snapshot = table.append(rows((1, "a")))
    between_commits = datetime.now(UTC)
    table.append(rows((2, "a")))
    assert_same_rows(table.read_since(first_snapshot), [(2, "a")])
    table.overwrite(rows((3, "a")))
    assert table.snapshot_at(before_creation) is None
    assert_same_rows(table.read(table.snapshot_at(between_commits)), [(1, "a")])
    assert_same_rows(table.read(), [(3, "a")])
    with pytest.raises(StaleWrite):
        table.read_since(first_snapshot)


def test_required_column_is_enforced(table, rows):
    table.append(
        rows((1, "a")), schema=StructType.fromDDL("n int not null, zone string")
    )
    with pytest.raises(Exception, match="the required column n is null"):
        table.append(rows((None, "a")))
    assert table.snapshot().version == 1


def test_partition_overwrite_preserves_other_partitions_and_later_appends(table, rows):
    base_snapshot = table.append(rows((1, "a"), (2, "b")), partition_by=["zone"])
    partition_b_files = set(table.read(base_snapshot, {("b",)}).inputFiles())
    table.append(rows((3, "a")))
    table.replace_folders(base_snapshot, {("a",)}, rows((10, "c")))
    assert_same_rows(table.read(), [(2, "b"), (3, "a"), (10, "c")])
    assert partition_b_files <= set(table.read().inputFiles())
    with pytest.raises(StaleWrite):
        table.replace_folders(base_snapshot, {("b",)}, rows())


def test_changing_columns_or_partitioning_requires_overwrite_schema(table, rows):
    table.append(rows((1, "a")), partition_by=["zone"])
    new_schema_df = rows((1, date(2025, 3, 5)), schema="n int, day date")
    for write in (table.append, table.overwrite):
        with pytest.raises(SchemaMismatch):
            write(new_schema_df, partition_by=["day"])
    table.overwrite(new_schema_df, partition_by=["day"], overwrite_schema=True)
    assert_same_rows(table.read(), [(1, date(2025, 3, 5))])


def test_merge_schema_adds_nested_fields_without_rewriting_files(table, rows):
    first_snapshot = table.append(
        rows(([{"a": 1}],), schema="items array<struct<a: int>>")
    )
    table.append(
        rows(([{"b": "x"}], 2), schema="items array<struct<b: string>>, n int"),
        merge_schema=True,
    )
    assert table.snapshot().directories[:1] == first_snapshot.directories
    assert_same_rows(table.read(), [([(1, None)], None), ([(None, "x")], 2)])


@pytest.mark.parametrize(
    ("incoming", "merge"),
    [
        ("id long, a int, b int", False),
        ("id long", False),
        ("a int", True),
        ("id string, a int", True),
    ],
)
def test_incompatible_schemas_are_rejected(spark, incoming, merge):
    table_schema = StructType.fromDDL("id long not null, a int")
    with pytest.raises(SchemaMismatch):
        schema_after_append(table_schema, StructType.fromDDL(incoming), merge)


def test_skewed_partition_is_split_into_bounded_number_of_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), target_file_rows=1000)
    skewed_df = spark.range(9000).withColumn("zone", F.when(F.col("id") < 8500, "hot"))
    table.append(skewed_df, partition_by=["zone"])
    stats_by_zone = {
        stats.zone: stats for stats in named_rows(get_partition_file_stats(table))
    }
    assert stats_by_zone[None].file_count == 1
    assert 9 <= stats_by_zone["hot"].file_count < 18
    assert stats_by_zone["hot"].largest_file_rows <= 1000


def test_registered_table_shows_only_committed_rows(spark, table, rows):
    base_snapshot = table.append(rows((1, "a"), (2, "b")), partition_by=["zone"])
    qualified_name = register_table(table, "Tests", "my-table")
    with pytest.raises(SimulatedCrash):
        FaultInjectingTable(spark, table.path, [crash]).append(rows((9, "a")))
    table.replace_folders(base_snapshot, {("a",)}, rows((3, "a")))
    assert_same_rows(spark.table("tests.my_table"), [(1, "a"), (2, "b")])
    register_table(table, "Tests", "my-table")
    assert_same_rows(spark.table("tests.my_table"), [(3, "a"), (2, "b")])
    assert (
        get_table_properties(spark, qualified_name)[CONFIGURED_NAME_PROPERTY]
        == "my-table"
    )


def test_registration_refreshes_table_recreated_at_same_path(
    spark, table, rows, tmp_path
):
    for n in range(2):
        table.append(rows((n, "old")))
    register_table(table, "tests", "renewed")
    (tmp_path / "table").rename(tmp_path / "retired")
    recreated_table = Table(spark, table.path)
    recreated_table.append(rows((0, "new")))
    assert_same_rows(
        spark.table(register_table(recreated_table, "tests", "renewed")), [(0, "new")]
    )


def test_two_configured_names_cannot_share_a_catalog_name(table, rows):
    table.append(rows((1, "a")))
    register_table(table, "tests", "same-name")
    with pytest.raises(ConfigError, match="already stands for"):
        register_table(table, "tests", "same.name")


def test_registration_does_not_replace_unrelated_view(spark, table, rows):
    spark.sql("CREATE VIEW default.mine AS SELECT 7 AS n")
    table.append(rows((1, "a")))
    with pytest.raises(ConfigError, match="is taken"):
        register_table(table, "default", "mine")
    assert_same_rows(spark.table("default.mine"), [(7,)])


def test_file_can_be_created_only_once(spark, tmp_path):
    store = HadoopStore(spark, str(tmp_path))
    path = f"{tmp_path}/commit"
    assert [store.create_once(path, text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert (store.read_text(path), store.children(str(tmp_path))) == (
        "first",
        ["commit"],
    )


def test_configure_s3_path_uses_s3a_and_sets_bucket_region(spark):
    assert configure_s3_path(spark, "/lake/t", "eu-west-1") == "/lake/t"
    assert (
        configure_s3_path(spark, "s3://example-lake/t", "eu-west-1")
        == "s3a://example-lake/t"
    )
    assert (
        spark._jsc.hadoopConfiguration().get(
            "fs.s3a.bucket.example-lake.endpoint.region"
        )
        == "eu-west-1"
    )
