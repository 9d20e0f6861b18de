"""Document quality ranking learned from preference pairs, with a quantile-based cutoff.

In the Bradley-Terry model (1952), the probability that one document is preferred to another is the
logistic function of their score difference. Scores here are linear in the text features, so the
model is fit by logistic regression on feature differences, without an intercept. Scores only rank
documents; a quantile over the whole corpus determines which ones pass.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import map_texts
from playmart.llm.corpus import sample_by_hash, sample_labels
from playmart.llm.logistic import fit_logistic
from playmart.llm.words import WordBatch
from playmart.storage.scratch import materialize

# Byte classes whose frequencies are features: letters, digits, whitespace, and each ASCII symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
)
_BYTE_CLASSES += tuple(string.punctuation)
_BYTE_CLASS_MATRIX = np.array(
    [
        [*(chr(byte) in chars for chars in _BYTE_CLASSES), byte >= 128]
        for byte in range(256)
    ],
    float,
)

# Bin width and clipping limit of the score histogram used to compute quantiles.
SCORE_STEP = 0.01
SCORE_LIMIT = 500


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of byte-class, word-length and repetition features per text."""
    words, num_texts = WordBatch.of(texts), len(texts)
    data = np.frombuffer(words.data, np.uint8)
    lengths = np.diff(words.offsets)
    byte_counts = np.bincount(
        np.repeat(256 * np.arange(num_texts), lengths) + data, None, 256 * num_texts
    )
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts

    def mean_per_word(
        values: np.ndarray, text_indices: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) * inv_word_counts

    repeats_previous = np.zeros(len(word_lengths), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    ratios = [
        mean_per_word(repeats_previous),
        mean_per_word(word_lengths <= 1),
        mean_per_word(word_lengths <= 3),
    ]
    ratios.append(mean_per_word(word_lengths > 20))
    for shingle_words in (1, 3):
        text_indices, _, counts = words.shingles(shingle_words)
        ratios += [
            mean_per_word(counts - 1, text_indices),
            mean_per_word(counts * (counts - 1.0), text_indices) * inv_word_counts,
        ]
    byte_class_ratios = (
        byte_counts.reshape(num_texts, 256) @ _BYTE_CLASS_MATRIX / lengths[:, None]
    )
    ratios = np.column_stack([byte_class_ratios, *ratios])
    length_features = [
        np.log1p(words.counts),
        inv_word_counts,
        mean_per_word(np.log(word_lengths)),
    ]
    return np.column_stack([ratios, np.sqrt(ratios), *length_features])


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature from ``extract_text_features``."""

    weights: np.ndarray

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``strength``; differences are preference log-odds.

        Only the text is used, and null text is treated as empty. Duplicate rows and rows with a
        null id are scored like any other.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [(extract_text_features(texts) * self.weights).sum(axis=1)]

        return map_texts(docs, score_batch, "strength double")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 0.002,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` document ids.

    Pairs with a null or unknown id are ignored, duplicate pairs count each time, and contradictory
    pairs cancel out. ``penalty`` is the regularization strength per pair. With no valid pairs, all
    texts score 0.
    """
    non_null_pairs = preferences.select("winner", "loser").dropna()
    pairs = sample_by_hash(non_null_pairs, max_pairs, non_null_pairs.columns)
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(ids), "doc_id", "left_semi"
    )

    def serialize_features(texts: pa.Array) -> list[list[bytes]]:
        return [
            [row.tobytes() for row in extract_text_features(texts).astype(np.float32)]
        ]

    features_by_doc = map_texts(
        training_docs, serialize_features, "features binary"
    ).groupBy("doc_id")
    table = (
        features_by_doc.agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = extract_text_features(pa.array([""])).shape[1]
    features = np.frombuffer(
        b"".join(table["features"].to_pylist()), np.float32
    ).reshape(-1, num_features)
    known_ids = table["doc_id"].to_numpy()
    pairs = np.column_stack(pairs.toArrow().columns)
    winners, losers = np.searchsorted(
        known_ids, pairs[np.isin(pairs, known_ids).all(axis=1)]
    ).T
    if not len(winners):
        return Ranker(np.zeros(num_features))
    scale = features.std(axis=0, dtype=float) + 0.01
    differences = (features[winners] - features[losers]) / scale
    return Ranker(
        fit_logistic(differences, np.ones(len(winners)), penalty * len(winners)) / scale
    )


def preferences_from_labels(labels: DataFrame, max_pairs: int = 50_000) -> DataFrame:
    """Build up to ``max_pairs`` good-over-bad pairs from the bounded output of ``sample_labels``."""
    table = labels.toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy().astype(np.int64)
    is_good = table["label"].to_numpy() >= 0.5
    ids_by_class = (ids[is_good], ids[~is_good])
    rng = np.random.default_rng(0)
    num_pairs = min(max_pairs, 10 * len(ids)) if all(map(len, ids_by_class)) else 0
    winners, losers = (
        rng.permutation(np.resize(doc_ids, num_pairs)) for doc_ids in ids_by_class
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


@dataclass(frozen=True)
class ScoreQuantiles:
    """Histogram of strengths: exact document counts per non-empty bin, in ascending bin order."""

    bins: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> ScoreQuantiles:
        clipped = F.greatest(
            F.least("strength", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)
        )
        table = (
            scored.groupBy(F.floor(clipped / SCORE_STEP).alias("bin")).count().toArrow()
        )
        return cls(*(column.to_numpy() for column in table.sort_by("bin").columns))

    def cuts(self, fractions: np.ndarray) -> np.ndarray:
        """Return a strength cutoff per fraction, with at most that fraction of documents below it.

        Cutoffs lie midway between non-empty bins, so tied documents stay on the same side.
        """
        if not len(self.bins):
            return np.zeros(len(fractions))
        bins_below = np.searchsorted(
            np.cumsum(self.counts), fractions * self.counts.sum() + 1e-6, "right"
        )
        edges = np.concatenate([self.bins[:1] - 200, self.bins, self.bins[-1:] + 200])
        return (edges[bins_below] + 1 + edges[bins_below + 1]) / 2 * SCORE_STEP


def grade_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rejected_share: float | None = None,
    pass_mark: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Train a ranker and return each document's ``doc_id``, ``strength`` and ``score``.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). At most ``max_examples``
    labels are used. Null labels are ignored and duplicates are averaged. The score increases with
    strength from 0 to 1, and is below ``pass_mark`` for the bottom ``rejected_share`` of documents.
    By default, that fraction is tuned against the labels in steps of 0.001. If either class is
    missing, all texts tie, and they pass unless the labels are all bad.
    """
    sample = sample_labels(labels, max_examples)
    ranker = fit_ranker(
        docs, preferences_from_labels(sample, max_examples), max_examples
    )
    scored = materialize(ranker.strengths(docs))
    quantiles = ScoreQuantiles.of(scored)
    if rejected_share is None:
        rejected_share = _tune_rejection_rate(scored, sample, quantiles, pass_mark)
    cutoff = float(quantiles.cuts(np.array([rejected_share]))[0])
    return scored.withColumn(
        "score", _shifted_sigmoid(F.col("strength") - cutoff, pass_mark)
    )


def _tune_rejection_rate(
    scored: DataFrame, labels: DataFrame, quantiles: ScoreQuantiles, pass_mark: float
) -> float:
    """Return the rejection rate that minimizes misclassification cost.

    A lower ``pass_mark`` penalizes false rejections more heavily.
    """
    labelled = scored.join(F.broadcast(labels), "doc_id").groupBy("doc_id", "label")
    table = (
        labelled.agg(F.max("strength").alias("strength")).toArrow().sort_by("strength")
    )
    if not len(table):
        return 0.0
    rates = np.linspace(0, 1, 1001)
    rejected_counts = np.searchsorted(
        table["strength"].to_numpy(), quantiles.cuts(rates)
    )
    costs = np.concatenate([[0], np.cumsum(table["label"].to_numpy() - pass_mark)])[
        rejected_counts
    ]
    best_rates = rates[np.isclose(costs, costs.min(), rtol=0)]
    cutoffs = quantiles.cuts(best_rates)
    return float(best_rates[np.abs(cutoffs - (cutoffs[0] + cutoffs[-1]) / 2).argmin()])


def _shifted_sigmoid(margin: Column, value_at_zero: float) -> Column:
    return 1 / (1 + F.exp(-margin - math.log(value_at_zero / (1 - value_at_zero))))
