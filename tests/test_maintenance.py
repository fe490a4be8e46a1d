"""Tests for table compaction, upserts, partition repair and vacuum."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from landfall.errors import VerificationFailed
from landfall.maintenance.compaction import (
    compact,
    get_partition_file_stats,
    require_same_rows,
)
from landfall.maintenance.merge import upsert
from landfall.maintenance.repair import rehome
from landfall.maintenance.vacuum import find_unused_directories
from landfall.plans.drills.faults import FaultInjectingTable, SimulatedCrash, crash
from landfall.sinks.catalog import get_table_properties, register_table
from landfall.sinks.table import Table
from landfall.sources.local import local_rows
from landfall.streaming.job import run_concurrently
from tests.support.tables import assert_same_rows, to_tuples

MULTI_PARTITION_ROWS = [(n, zone) for n in range(3) for zone in ("a", "", None)]


@pytest.fixture
def rows(spark):
    return lambda *values, schema="n int, zone string": local_rows(
        spark, values, schema
    )


@pytest.fixture
def scattered(spark, tmp_path, rows):
    """Return a table with three partitions, each containing three single-row files."""
    table = Table(spark, str(tmp_path), target_file_rows=10)
    for start in range(0, len(MULTI_PARTITION_ROWS), 3):
        table.append(
            rows(*MULTI_PARTITION_ROWS[start : start + 3]), partition_by=["zone"]
        )
    return table


def count_files_by_partition(table: Table) -> dict:
    return dict(to_tuples(get_partition_file_stats(table).select("zone", "file_count")))


def get_partition_files(table: Table, zone: str) -> set[str]:
    return set(table.read(folders={(zone,)}).inputFiles())


def test_compaction_rewrites_only_selected_partitions_with_small_files(scattered):
    assert compact(scattered, where=F.col("zone") == "") == 1
    assert count_files_by_partition(scattered) == {"a": 3, "": 1, None: 3}
    assert [compact(scattered), compact(scattered)] == [2, 0]
    assert count_files_by_partition(scattered) == {"a": 1, "": 1, None: 1}
    assert_same_rows(scattered.read(), MULTI_PARTITION_ROWS)


def test_compaction_removes_replaced_directories_from_snapshot_and_catalog(
    spark, tmp_path, rows
):
    batches = [[(n, None), (n, f"only {n}/%")] for n in range(50)]
    appends = [
        partial(Table(spark, str(tmp_path)).append, rows(*batch), partition_by=["zone"])
        for batch in batches
    ]
    run_concurrently(appends, 4)
    table = Table(spark, str(tmp_path), target_file_rows=100)
    register_table(table, "tests", "many-commits")
    assert (len(table.snapshot().directories), compact(table)) == (50, 1)
    (compacted_dir,) = table.snapshot().directories
    table_name = register_table(table, "tests", "many-commits")
    partitions = to_tuples(
        spark.sql(
            f"SHOW PARTITIONS {get_table_properties(spark, table_name)['landfall.files']}"
        )
    )
    assert [partition.partition("/")[0] for (partition,) in partitions] == [
        compacted_dir
    ] * 51
    assert_same_rows(
        spark.table(table_name), [row for batch in batches for row in batch]
    )


def test_compaction_skips_files_at_target_size(scattered, rows):
    scattered.append(rows((3, "a"), *((n, "full") for n in range(10))))
    files_before = get_partition_files(scattered, "full")
    compact(scattered)
    assert (
        get_partition_files(scattered, "full"),
        len(scattered.snapshot().directories),
    ) == (files_before, 2)


def test_interrupted_compaction_leaves_data_unchanged(spark, scattered):
    with pytest.raises(SimulatedCrash):
        compact(
            FaultInjectingTable(spark, scattered.path, [crash], target_file_rows=10)
        )
    assert_same_rows(scattered.read(), MULTI_PARTITION_ROWS)


def test_compaction_preserves_concurrent_appends(spark, scattered, rows):
    concurrent_appends = [lambda _table: scattered.append(rows((99, "a")))]
    compact(
        FaultInjectingTable(
            spark, scattered.path, concurrent_appends, target_file_rows=10
        )
    )
    assert_same_rows(scattered.read(), [*MULTI_PARTITION_ROWS, (99, "a")])


@pytest.mark.parametrize(
    "new", [[("a", None)], [("a", None)] * 3, [("a", None), (None, "a")]]
)
def test_verification_detects_missing_extra_and_changed_rows(rows, new):
    schema = "x string, y string"
    with pytest.raises(VerificationFailed):
        require_same_rows(
            rows(("a", None), ("a", None), schema=schema), rows(*new, schema=schema)
        )


def test_upsert_replaces_all_matching_rows_and_skips_unaffected_partitions(table, rows):
    snapshot = table.append(
        rows((1, "a"), (1, "b"), (2, "b"), (3, "c")), partition_by=["zone"]
    )
    files_before = get_partition_files(table, "c")
    upsert(table, snapshot, rows((1, "d"), (4, "d")), ["n"])
    assert_same_rows(table.read(), [(1, "d"), (2, "b"), (3, "c"), (4, "d")])
    assert get_partition_files(table, "c") == files_before


def test_repair_rewrites_only_partitions_with_misplaced_rows(table, rows):
    correct_row = ('{"zone": "a"}', "a")
    misplaced_row = ('{"zone": 7}', "b")
    missing_key_row = ("{}", "b")
    input_df = rows(
        correct_row,
        misplaced_row,
        missing_key_row,
        schema="payload string, zone string",
    )
    table.append(input_df, partition_by=["zone"])
    files_before = get_partition_files(table, "a")
    assert_same_rows(rehome(table), [(misplaced_row[0], "7", ["b"])])
    assert_same_rows(
        table.read(), [correct_row, (misplaced_row[0], "7"), missing_key_row]
    )
    assert get_partition_files(table, "a") == files_before


def test_vacuum_lists_unused_directories_after_retention_period(spark, table, rows):
    (replaced_dir,) = table.append(rows((1, "a"))).directories
    with pytest.raises(SimulatedCrash):
        FaultInjectingTable(spark, table.path, [crash]).append(rows((2, "a")))
    (active_dir,) = table.overwrite(rows((3, "a"))).directories
    assert find_unused_directories(table, timedelta(hours=1)) == []
    unused_dirs = {
        path.rpartition("/")[2] for path in find_unused_directories(table, timedelta(0))
    }
    assert len(unused_dirs) == 2
    assert replaced_dir in unused_dirs and active_dir not in unused_dirs


def test_vacuum_lists_unused_partition_directories_of_partially_replaced_writes(
    scattered,
):
    compact(scattered, where=F.col("zone") == "a")
    unused_dirs = find_unused_directories(scattered, timedelta(0))
    assert [path.rpartition("/")[2] for path in unused_dirs] == ["zone=a"] * 3
    active_dirs = {
        f"{scattered.data_path}/{leaf}"
        for leaf in scattered.leaves(scattered.snapshot())
    }
    assert active_dirs.isdisjoint(unused_dirs)
