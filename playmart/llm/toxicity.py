"""A toxicity classifier trained by weak supervision.

1. Voters (labelling functions) are built-in lexicons and patterns, plus lexicons mined from any
   labelled toxic documents and from words that strongly co-occur with abusive ones. Mined lexicons
   let the model generalize to other languages. Built-in words that the labels show to be harmless
   in the corpus are removed.
2. Vote patterns are counted over the whole corpus. From the counts, a generative label model
   estimates each voter's accuracy and the correlations between voters.
3. A linear bag-of-words classifier is trained on the label model's posteriors. Its features also
   include borderline words whose precision is too low for a voter.

Word counts cover all documents. Shuffled data is mostly counts, and only the hashes of words with
enough evidence are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    map_texts,
    configure_workers,
    find_run_bounds,
    iter_slices,
)
from playmart.llm.corpus import (
    sample_by_hash,
    drop_null_ids,
    materialize_with_broadcast_hint,
    unique_column_name,
)
from playmart.llm.label_model import LabelModel, fit_label_model
from playmart.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from playmart.llm.voters import (
    LEXICONS,
    PATTERNS,
    Vocabulary,
    Voters,
    hash_lexicon,
    extract_normalized_words,
)
from playmart.llm.words import WordBatch
from playmart.storage.scratch import materialize

# Vote patterns are collected to the driver. This limit caps them at about a million.
MAX_VOTERS = 20

# Minimum smoothed precision for a word to be used as a feature and by a voter, respectively.
_DOUBTFUL_FROM, _SURE_FROM = 0.4, 0.5

_NO_WORDS = np.empty(0, np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray

    def with_scores(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add each row's toxicity probability, from 0 to 1, based only on its text.

        Null and empty texts score like a short text with no in-vocabulary words. Duplicate rows
        and rows with a null id are scored like any other.
        """
        configure_workers(docs.sparkSession)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            chunks = [
                self._scores(extract_normalized_words(texts[rows]))
                for rows in iter_slices(texts)
            ]
            return pa.chunked_array(chunks, pa.float64()).combine_chunks()

        return docs.withColumn(column, score("text"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_col = unique_column_name(docs, "_score")
        return (
            self.with_scores(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def _scores(self, words: WordBatch) -> np.ndarray:
        doc_word_pairs = _find_doc_word_pairs(self.vocabulary, words)
        features = _build_features(
            self.vocabulary, self.voters, *doc_word_pairs, words.counts
        )
        return sigmoid(features @ self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on ``docs`` and optional ``labels`` (``doc_id`` and ``label``, 1 for toxic).

    Lexicons and the label model use all documents and labels, and every word with enough evidence
    is kept. Only the classifier weights are fitted on a sample: the posterior labels of at most
    ``max_examples`` documents. Null and unmatched labels are ignored, and multiple labels for one
    document are averaged. If ``docs`` is empty, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", "text")
    if labels is None:
        labels = docs.sparkSession.range(0).selectExpr("id AS doc_id", "id AS label")
    labels = drop_null_ids(labels).filter(F.isnotnull("label"))
    labels = materialize_with_broadcast_hint(
        labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    with_labels = texts.join(labels, "doc_id", "left")
    sampled_ids = sample_by_hash(drop_null_ids(texts).select("doc_id"), max_examples)
    examples = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")

    def get_labels(batch: pa.RecordBatch, _: WordBatch) -> np.ndarray:
        return batch["label"].to_numpy()

    def predict_weak_labels(batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
        return (
            seed_voters.first_odds(seed_voters.votes(batch["text"], words)) > 0
        ).astype(float)

    seed_lexicons = {name: hash_lexicon(words) for name, words in lexicons.items()}
    labelled = with_labels.filter(F.isnotnull("label"))
    seed_words = Voters(seed_lexicons, _NO_WORDS, {}).abusive
    label_ratings = _rate_words(
        labelled.select("text", "label"), get_labels, seed_words.hashes
    )
    seed_lexicons = {
        name: np.setdiff1d(words, label_ratings.harmless)
        for name, words in seed_lexicons.items()
    }
    seed_voters = Voters(seed_lexicons, label_ratings.toxic, patterns)
    weak_ratings = _rate_words(texts.select("text"), predict_weak_labels, _NO_WORDS)
    mined_hashes = np.append(
        label_ratings.toxic,
        np.setdiff1d(weak_ratings.toxic, seed_voters.vocabulary.hashes),
    )
    voters = Voters(seed_lexicons, mined_hashes, patterns)
    label_model = _fit_to_votes(with_labels, voters)
    vocabulary = Vocabulary([weak_ratings.doubtful, voters.vocabulary.hashes])

    def featurize(texts: pa.Array) -> Sequence:
        words = extract_normalized_words(texts)
        doc_indices, word_ids = _find_doc_word_pairs(vocabulary, words)
        bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        word_id_lists = pa.ListArray.from_arrays(bounds, word_ids.astype(np.int32))
        return (
            word_id_lists,
            words.counts,
            label_model.posteriors(voters.votes(texts, words)),
        )

    featurized = map_texts(
        examples, featurize, "used array<int>, words long, posterior double"
    )
    train_table = (
        featurized.orderBy("doc_id", "words", "used").limit(max_examples).toArrow()
    )
    return ToxicityModel(
        voters, label_model, vocabulary, _fit_weights(vocabulary, voters, train_table)
    )


def _fit_weights(
    vocabulary: Vocabulary, voters: Voters, examples: pa.Table
) -> np.ndarray:
    """Fit weights on two copies of each example: unchanged, and with seed lexicon words masked.

    Without masking, the classifier would only learn to reproduce the seed lexicons. The masked
    copies get a separate intercept, which is dropped after fitting.
    """
    word_ids, doc_indices = flatten_lists(examples["used"].combine_chunks())
    seed_hashes = np.setdiff1d(voters.abusive.hashes, voters.mined)
    num_examples = len(examples)
    is_non_seed = ~np.isin(vocabulary.hashes, seed_hashes)[word_ids]
    doc_word_pairs = np.append(
        doc_indices, num_examples + doc_indices[is_non_seed]
    ), np.append(word_ids, word_ids[is_non_seed])
    features = _build_features(
        vocabulary, voters, *doc_word_pairs, np.tile(examples["words"].to_numpy(), 2)
    )
    features = features.beside(np.repeat([0.0, 1.0], num_examples)[:, None])
    return fit_logistic(
        features, np.tile(examples["posterior"].to_numpy(), 2), penalty=0.1
    )[:-1]


def _find_doc_word_pairs(
    vocabulary: Vocabulary, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices, word_ids = vocabulary.find(words)
    return np.divmod(
        np.unique(doc_indices * (len(vocabulary) + 1) + word_ids), len(vocabulary) + 1
    )


def _build_features(
    vocabulary: Vocabulary,
    voters: Voters,
    doc_indices: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
) -> SparseMatrix:
    """Build binary bag-of-words features, plus aggregates that pool evidence across rare words.

    A match may be a weaker signal in a long text. Seed and mined words get separate length weights.
    """

    def count_matches(word_hashes: np.ndarray) -> np.ndarray:
        is_match = np.isin(vocabulary.hashes, word_hashes)[word_ids]
        return np.bincount(doc_indices[is_match], minlength=len(lengths))

    num_abusive = count_matches(voters.abusive.hashes)
    num_mined = count_matches(voters.mined)
    source_flags = [
        num_abusive > num_mined,
        (num_abusive == num_mined) & (num_mined > 0),
    ]
    length_features = [
        flag * np.log1p(lengths / (200 * np.maximum(num_abusive, 1)))
        for flag in source_flags
    ]
    aggregates = np.column_stack(
        [np.ones(len(lengths)), num_abusive > 1, *source_flags, *length_features]
    )
    shape = len(lengths), len(vocabulary)
    return SparseMatrix(doc_indices, word_ids, np.ones(len(doc_indices)), shape).beside(
        aggregates
    )


def _fit_to_votes(docs: DataFrame, voters: Voters) -> LabelModel:
    """Fit the label model on the vote patterns of all rows. ``label`` may be null."""
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"there may be {MAX_VOTERS} voters; merge some lexicons or patterns"
        )
    bits = np.arange(len(voters.names))

    def encode_votes(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                texts = batch["text"][rows]
                yield voters.votes(texts, extract_normalized_words(texts)) @ (
                    1 << bits
                ), batch["label"][rows]

    patterns = map_batches(
        docs.select("text", "label"), encode_votes, "pattern long, label double"
    )
    pattern_counts = (
        patterns.groupBy("pattern", F.round("label").alias("label")).count().toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    votes = (pattern_counts["pattern"].to_numpy()[:, None] >> bits) & 1
    counts = pattern_counts["count"].to_numpy()
    labels = pattern_counts["label"].to_numpy()
    return fit_label_model(votes, counts, labels, sigmoid(voters.first_odds(votes)))


class _WordRatings(NamedTuple):
    """Word hashes grouped by how often the documents containing them are toxic."""

    toxic: np.ndarray
    doubtful: np.ndarray
    harmless: np.ndarray


def _rate_words(
    docs: DataFrame,
    label_fn: Callable[[pa.RecordBatch, WordBatch], np.ndarray],
    seed_hashes: np.ndarray,
) -> _WordRatings:
    """Find words that occur mostly in toxic ``docs``, and seed words that are clearly harmless.

    In a larger corpus, more rare words look toxic by chance. Precision is therefore smoothed with
    a pseudocount of clean documents, which grows by one per tenfold increase in corpus size.

    Exact duplicates count as one document, toxic or clean. Rare words in a toxic document with
    many near-duplicates would still qualify, but they always follow the same word, so a word must
    also have diverse predecessors. These are counted in a 64-bit sketch used only for filtering.
    """
    docs, num_docs = _deduplicate_texts(docs)

    def count_batch_words(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for rows in iter_slices(batch["text"], 4 << 20):
                words = extract_normalized_words(batch["text"][rows])
                yield _count_words(words, label_fn(batch[rows], words))

    counts = map_batches(
        docs, count_batch_words, "word long, toxic double, clean double, contexts long"
    )
    totals = counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.bit_count(F.bit_or("contexts")).alias("contexts"),
    )
    pseudocount = math.log10(10 * num_docs + 10)
    smoothed_total = F.col("toxic") + F.col("clean") + pseudocount
    precision = F.round(F.col("toxic") / smoothed_total, 6)
    num_predecessors = -64 * F.log(1 - F.col("contexts") / 64.001)
    is_diverse = 4 * F.col("contexts") >= F.least("toxic", F.lit(64))
    is_diverse &= num_predecessors / (num_predecessors + pseudocount) >= _DOUBTFUL_FROM
    is_seed = F.col("word").isin(seed_hashes.view(np.int64).tolist())
    is_harmless = is_seed & (F.col("clean") / smoothed_total >= _SURE_FROM)
    candidates = totals.filter(
        is_harmless | (is_diverse & (precision >= _DOUBTFUL_FROM))
    )
    category = F.when(is_harmless, 2).when(precision < _SURE_FROM, 1).otherwise(0)
    ratings = candidates.select(
        "word", category.alias("verdict"), precision.alias("precision")
    ).toArrow()
    ratings = ratings.sort_by([("precision", "descending"), ("word", "ascending")])
    hashes = ratings["word"].to_numpy()
    categories = ratings["verdict"].to_numpy()
    return _WordRatings(
        *(hashes.view(np.uint64)[categories == code] for code in range(3))
    )


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate on ``text``, averaging other columns, and return the result and its row count.

    Texts that occur only once are identified by hash and bypass the aggregation.
    """
    hashed = docs.withColumn("digest", F.xxhash64("text"))
    digest_counts = materialize(hashed.groupBy("digest").count())
    duplicate_digests = materialize_with_broadcast_hint(
        digest_counts.filter("count > 1").select("digest")
    )
    avg_exprs = [F.avg(name).alias(name) for name in docs.columns if name != "text"]
    merged = hashed.join(duplicate_digests, "digest", "left_semi").groupBy("digest")
    merged = merged.agg(F.first("text").alias("text"), *avg_exprs)
    unique_docs = hashed.join(duplicate_digests, "digest", "left_anti")
    return unique_docs.unionByName(merged).drop("digest"), digest_counts.count()


def _count_words(words: WordBatch, toxicity: np.ndarray) -> Sequence[np.ndarray]:
    """Count toxic and clean documents per word, and sketch its predecessors in toxic documents."""
    order = np.argsort(words.hashes, kind="stable")
    first_positions = order[
        find_run_bounds(words.hashes[order], words.owners[order])[:-1]
    ]
    hashes = words.hashes[first_positions]
    doc_indices = words.owners[first_positions]
    predecessors = np.where(
        first_positions > words.bounds[doc_indices],
        words.hashes[first_positions - 1],
        0,
    )
    context_bits = (toxicity[doc_indices] >= 0.5).astype(np.uint64) << (
        predecessors >> 58
    )
    bounds = find_run_bounds(hashes)
    toxic_counts = np.add.reduceat(toxicity[doc_indices], bounds[:-1])
    sketches = np.bitwise_or.reduceat(context_bits, bounds[:-1]).view(np.int64)
    return (
        hashes[bounds[:-1]].view(np.int64),
        toxic_counts,
        np.diff(bounds) - toxic_counts,
        sketches,
    )
