"""Tests for query plan properties that affect job performance at scale."""

from __future__ import annotations

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from landfall.errors import ConfigError
from landfall.operators.layouts import RAW_TEXT_FIELDS, DeclaredLayout
from landfall.session import defaults
from landfall.sources.archive import Archive
from landfall.storage import HadoopStore
from landfall.workspace import saved_steps, get_shared_root
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.plans import get_executed_plan, get_query_plan
from tests.support.tables import write_tables
from tests.support.verdicts import JOBS


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(
        write_tables(
            tmp_path_factory.mktemp("tables"), generate_edge_case_tables(3)
        ).folder
    )


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "start_positions",
        "topic_health_check",
        "late_message_report",
        "audit_delivery",
    ],
)
def test_offset_jobs_prune_payload_column(spark, folder, name):
    read_schemas = re.findall(
        r"ReadSchema: .*", get_query_plan(JOBS[name](spark, folder))
    )
    assert read_schemas and not any("payload" in schema for schema in read_schemas)


@pytest.mark.parametrize("name", ["decode_envelope", "neutral_envelope"])
def test_row_level_jobs_do_not_shuffle(spark, folder, name):
    assert "Exchange" not in get_query_plan(JOBS[name](spark, folder))


@pytest.mark.parametrize(
    "name",
    [
        "ingest_metrics",
        "partition_ownership_history",
        "late_message_report",
        "audit_delivery",
    ],
)
def test_running_aggregates_scan_their_table_once(spark, folder, name):
    assert get_executed_plan(JOBS[name](spark, folder)).count("FileScan") == 1


def test_validation_shuffles_results_without_payloads(spark, folder):
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(JOBS["parse_status"](spark, folder))
    )
    assert len(exchanges) == 1 and "payload" not in exchanges[0]


def test_intermediate_files_are_deleted_on_context_exit(spark):
    with saved_steps(spark) as materialize:
        (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert HadoopStore(spark, file_path).exists(file_path)
    assert not HadoopStore(spark, file_path).exists(file_path)


def test_topic_filter_is_pushed_down(spark, folder):
    assert "EqualTo(topic,telemetry)" in get_query_plan(
        JOBS["typed_parse_scalars"](spark, folder)
    )


def test_payload_is_parsed_once_without_python_udfs(spark, folder):
    validated_df = DeclaredLayout(RAW_TEXT_FIELDS, ["a", "b"]).judge(
        Archive(spark, folder).records()
    )
    plan = get_query_plan(validated_df.filter("reason IS NULL").select("row.*"))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/nfs/"}
    )
    assert get_shared_root(configured_session) == "/nfs"


def test_defaults_preserve_user_config_and_apply_until_last_context_exits(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_set_key = "spark.sql.shuffle.partitions"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(defaults(spark, {unset_key: "5", user_set_key: "5"}))
        with defaults(spark, {unset_key: "5"}):
            outer_stack.close()
            assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == (
                "5",
                "8",
            )
    assert spark.conf.get(unset_key, None) is None
