from __future__ import annotations

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.logistic import fit_logistic, sigmoid
from playmart.llm.quality import fit_ranker, grade_documents
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    compute_holdout_error_rates,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def make_graded_quality_documents(spark):
    """Create 200 documents whose symbol ratio increases with their id."""
    return documents(
        spark, {n: generate_unique_text(n, 200 - n) + " $$$" * n for n in range(200)}
    )


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_won = rng.random(len(differences)) < sigmoid(differences @ weights)
    differences[~first_won] *= -1
    fitted = fit_logistic(differences, np.ones(len(differences)), 0.1)
    assert fitted == pytest.approx(weights, abs=0.06)


def test_ranks_all_documents_from_pairwise_preferences(spark):
    pairs = [(n, n + gap) for n in range(0, 200, 2) for gap in (10, 30)] + [
        (None, 1),
        (30, 0),
    ]
    docs = make_graded_quality_documents(spark)
    ranker = fit_ranker(docs, frame(spark, "winner long, loser long", pairs))
    ids, strengths = np.array(collect_sorted_rows(ranker.strengths(docs))).T
    assert np.corrcoef(ids, strengths.argsort().argsort())[0, 1] < -0.99


@pytest.mark.parametrize(
    "share, rejected", [(None, 80), (0.0, 0), (0.25, 50), (1.0, 200)]
)
def test_threshold_is_calibrated_to_rejection_quantile(spark, share, rejected):
    labels = frame(spark, LABEL_SCHEMA, [(n, int(n < 120)) for n in range(200)])
    scored = grade_documents(
        make_graded_quality_documents(spark),
        labels,
        rejected_share=share,
        pass_mark=0.3,
    )
    assert scored.filter("score < 0.3").count() == pytest.approx(rejected, rel=0.04)


def test_holdout_error_rates_are_low(spark, large_sample):
    scored = queries.score_quality(spark, large_sample)
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        scored, large_sample, "quality"
    )
    assert false_positive_rate < 0.03 and false_negative_rate < 0.01


@pytest.mark.parametrize(
    "labels, passing",
    [
        ([], "all"),
        ([(7, 1), (None, 0), (8, None)], "all"),
        ([(7, 0)], "none"),
        ([(7, 1), (7, 1), (8, 1), (6, 0), (2, 0), (404, 0)], "some"),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels, passing):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = grade_documents(docs, frame(spark, LABEL_SCHEMA, labels)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) == 1
    expected_predictions = {"all": {True}, "none": {False}, "some": {True, False}}[
        passing
    ]
    assert {row.score >= 0.5 for row in rows} == expected_predictions
