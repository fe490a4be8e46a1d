"""Tests for text statistics against reference SQL, and robust estimation against injected outliers and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from landfall.llm import jobs
from landfall.llm.mcd import chi_square_quantile, with_robust_distance
from landfall.llm.quality import drop_low_quality, text_statistics
from landfall.sources.local import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, run_reference_sql
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, named_rows, to_tuples


def test_sample_matches_reference_statistics_and_labels(spark, sample):
    results = jobs.quality_verdicts(spark, str(sample.folder)).toArrow()
    expected = run_reference_sql("quality_statistics", sample.folder)
    assert_same_rows(results.select(expected.column_names), to_tuples(expected))
    predictions = {
        row.doc_id: row.kept for row in named_rows(results) if not row.base_failed
    }
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        labels = [
            label
            for label in sample.rows("labels")
            if label.quality == quality and label.doc_id in predictions
        ]
        assert (
            np.mean([predictions[label.doc_id] == quality for label in labels])
            >= min_recall
        )


def test_statistics_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0, 1, 0),
        "a a a a": (4, 4, 0, 0, 4, 1, 0),
        "a b c x\na b\nc": (7, 7, 0, 0, 6, 3, 0),
        "É😀 #\n\n<>\r\n<>\n<>": (4, 10, 7, 1, 0, 4, 1),
        "ab " * 100_000: (100_000, 200_000, 0, 0, 100_000, 1, 0),
    }
    stats_df = documents(spark, enumerate(expected)).select(
        "text", text_statistics("text")
    )
    assert "Python" not in get_query_plan(stats_df)
    assert_same_rows(stats_df, expected.items())


def test_detects_outliers_per_source(spark):
    def make_tabular_text(seed: int) -> str:
        return random_text(seed, 120).replace(" ", " | ")

    inliers = [(i, random_text(i, 120), "en", None) for i in range(30)]
    inliers += [(i, make_tabular_text(i), None, "en") for i in range(30, 60)]
    inliers += [
        inliers[0],
        (None, random_text("no id", 30_000), "en", None),
        (60, make_tabular_text(60), None, None),
    ]
    outliers = [
        (61, make_tabular_text(61), "en", None),
        (62, random_text(62, 120), None, "en"),
        (None, make_tabular_text(63), "en", None),
    ]
    outliers += [
        (1, random_text(64, 120).upper(), "en", None),
        (65, random_text(65, 49), "en", None),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    assert_same_rows(
        drop_low_quality(documents(spark, inliers + outliers)),
        to_tuples(documents(spark, inliers)),
    )


def test_robust_distance_resists_masking_at_20_percent_contamination(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 1600),
            rng.normal([2, -2], 0.3, (400, 2)),
        ]
    )
    rows = [(i, 0, *point) for i, point in enumerate(points)]
    points_df = local_rows(spark, rows, "id int, group long, x double, y double")
    distances_df = with_robust_distance(points_df, {"x": 0.01, "y": 0.01}).select(
        "id", "distance"
    )
    actual = np.array(sorted(to_tuples(distances_df)))[:, 1]
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", points, np.linalg.inv(covariance), points)
    )
    assert actual[:1600].max() < 5 < actual[1600:].min()
    assert actual == pytest.approx(expected, rel=0.15, abs=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 5)] == pytest.approx(
        [5.024, 12.833], abs=1e-3
    )


def test_empty_table(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
