"""Tests for all built-in jobs against sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from landfall.errors import VerificationFailed
from landfall.plans.drills.faults import FaultInjectingTable
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import Tables, write_tables
from tests.support.verdicts import assert_expected_result, run_job, running


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def tables(request, spark, tmp_path_factory):
    if request.param == "sample":
        return Tables(request.getfixturevalue("sample_root") / "sf0.001")
    rows_by_table = generate_edge_case_tables(1) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_job_is_right"
    )
    with running(
        spark,
        dict.fromkeys(item.callspec.params["name"] for item in selected_tests),
        tables,
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", ["memory_sizing_model", "run_overload_model"])
def test_model_is_accurate_on_held_out_runs(name, spark, sample_root):
    large_sample = Tables(sample_root / "sf0.1")
    assert_expected_result(name, run_job(spark, name, large_sample), large_sample)


@pytest.mark.parametrize(
    "name", ["crash_restart_exactly_once", "rebalance_handover", "concurrent_writers"]
)
def test_drill_fails_if_fault_is_not_injected(name, spark, sample_root, monkeypatch):
    monkeypatch.delattr(FaultInjectingTable, "_publish")
    with pytest.raises(VerificationFailed, match="did not happen"):
        run_job(spark, name, Tables(sample_root / "sf0.001"))
