"""Tests for toxicity scoring. The abusive text is synthetic and does not target anyone."""

from __future__ import annotations

import random

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.label_model import fit_label_model
from playmart.llm.toxicity import fit_toxicity
from playmart.llm.voters import hash_lexicon
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    compute_holdout_error_rates,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def score_texts(model, spark, texts: list[str]) -> list[float]:
    scored_df = model.with_scores(documents(spark, enumerate(texts)))
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def make_toxicity_corpus(spark, toxic_words: list[str]):
    """Create 600 documents, inserting three of `toxic_words` into every tenth one."""
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        words = generate_unique_text(doc_id, 60).split()
        for word in rng.sample(toxic_words, 3) if doc_id % 10 == 0 else ():
            words.insert(rng.randrange(60), word)
        texts.append(" ".join(words))
    return documents(spark, enumerate(texts))


def test_label_model_estimates_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.25
    rates = [(0.8, 0.05), (0.7, 0.1), (0.6, 0.02), (0.75, 0.05), (0.6, 0.3)]
    votes = [rng.random(len(y_true)) < np.where(y_true, *rate) for rate in rates]
    votes += [votes[4] ^ (rng.random(len(y_true)) < 0.02) for _ in range(2)]
    votes = np.column_stack(votes).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_posteriors = patterns[:, :5].mean(axis=1)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), initial_posteriors
    )

    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.precisions == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    model_accuracy = ((model.posteriors(votes) > 0.5) == y_true).mean()
    assert (
        model_accuracy
        > 0.95
        > 0.9
        > ((votes.mean(axis=1) > 0.5) == y_true).mean() - 0.03
    )


def test_holdout_error_rates_are_low(spark, large_sample):
    scored_df = queries.score_toxicity(spark, large_sample)
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        scored_df, large_sample, "toxic"
    )
    assert false_positive_rate < 0.01 and false_negative_rate < 0.1


def test_learns_out_of_lexicon_words_without_labels(spark):
    model = fit_toxicity(
        make_toxicity_corpus(spark, ["idiot", "scum", "vile", "moron", "blorp"])
    )
    clean = generate_unique_text(5000, 60)
    texts = [
        clean,
        f"{clean} blorp",
        f"{clean} “IDIOT”, scum!",
        f"{generate_unique_text(1, 90_000)} vile moron",
    ]
    clean_score, unlisted_score, listed_score, suffix_score = score_texts(
        model, spark, texts
    )
    assert (
        clean_score < 0.05
        and unlisted_score > 10 * clean_score
        and listed_score > 0.7
        and suffix_score > 0.7
    )


def test_learns_from_labels_for_language_without_lexicon(spark):
    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_toxicity_corpus(spark, ["blorp", "grünk", "zzat", "fnarf"])
    model = fit_toxicity(docs, frame(spark, "doc_id long, label int", labels))
    retained_ids = {row.doc_id for row in model.drop_toxic(docs).collect()}
    assert retained_ids == {doc_id for doc_id in range(600) if doc_id % 10}


def test_non_toxic_labels_override_lexicon_entry(spark):
    docs = make_toxicity_corpus(spark, ["vile", "vile", "ville"])
    model = fit_toxicity(
        docs, frame(spark, "doc_id long, label int", [(n, 0) for n in range(200)])
    )
    assert model.drop_toxic(docs).count() == 600


def test_mines_words_from_all_documents_regardless_of_max_examples(spark):
    docs = make_toxicity_corpus(spark, ["idiot", "scum", "vile", "moron", "blorp"])
    assert hash_lexicon("blorp")[0] in fit_toxicity(docs, max_examples=20).voters.mined


def test_mines_words_from_all_labels_regardless_of_max_examples(spark):
    labels = frame(
        spark, "doc_id long, label int", [(n, int(n % 10 == 0)) for n in range(600)]
    )
    toxic_words = [f"blorp{n}" for n in range(8)]
    model = fit_toxicity(
        make_toxicity_corpus(spark, toxic_words), labels, max_examples=20
    )
    assert np.isin(hash_lexicon(" ".join(toxic_words)), model.voters.mined).sum() == 8


def test_mined_lexicon_includes_every_word_with_enough_evidence(spark):
    rng = random.Random(1)
    toxic_words = [f"blorp{n}" for n in range(6000)]
    texts = [
        (
            " ".join(rng.sample(toxic_words, 6000))
            if n < 12
            else generate_unique_text(n, 60)
        )
        for n in range(100)
    ]
    labels = frame(
        spark, "doc_id long, label int", [(n, int(n < 12)) for n in range(100)]
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    assert (
        np.isin(hash_lexicon(" ".join(toxic_words)), model.voters.mined).sum() == 6000
    )


def fit_model_from_labels(spark, toxic_texts: list[str], clean_texts: list[str]):
    texts = [*toxic_texts, *clean_texts]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    docs = documents(spark, enumerate(texts))
    return fit_toxicity(docs, frame(spark, "doc_id long, label int", labels))


@pytest.mark.parametrize("clean", [75, 750])
def test_mostly_toxic_words_are_flagged_at_any_corpus_size(spark, clean):
    texts = [
        f"{generate_unique_text(n, 4)} vile {generate_unique_text(n + 9000, 4)} blorp"
        for n in range(5 * clean)
    ]
    unrelated_texts = [generate_unique_text(n + 20_000, 30) for n in range(5 * clean)]
    model = fit_model_from_labels(spark, texts[clean:], texts[:clean] + unrelated_texts)
    assert np.isin(hash_lexicon("vile blorp"), model.voters.abusive.hashes).sum() == 2


def test_duplicate_documents_do_not_bias_the_lexicon(spark):
    toxic_texts = [
        f"{generate_unique_text(n, 4)} vile {generate_unique_text(n + 100, 4)} blorp"
        for n in range(30)
    ]
    toxic_texts += [f"a rare teapot {n}" for n in range(4)] * 50
    clean_texts = ["a vile blorp"] * 200 + [
        generate_unique_text(n + 200, 30) for n in range(200)
    ]
    abusive_hashes = fit_model_from_labels(
        spark, toxic_texts, clean_texts
    ).voters.abusive.hashes
    assert np.isin(hash_lexicon("vile blorp teapot"), abusive_hashes).tolist() == [
        True,
        True,
        False,
    ]


def test_scores_every_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = fit_toxicity(docs)
    rows = collect_sorted_rows(model.with_scores(docs).select("score"))
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < score < 0.5 for (score,) in rows
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs)
    assert score_texts(fit_toxicity(docs.limit(0)), spark, ["idiot"]) == [0.5]
