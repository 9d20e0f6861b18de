"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo a period.
Wherever a passage starts in two documents, some offset smaller than the period puts both
positions in the cover (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction
and Checking", 2003). The full-corpus pass thus hashes only anchors: short n-grams at cover
positions, about one per five words. Every duplicate window contains an anchor both documents share.

Shared anchors are then expanded to the windows containing them. Windows are compared by 128-bit
hash, which avoids pairwise comparison and keeps the work linear in the documents sharing a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.batches import (
    Batches,
    sizes_to_bounds,
    flatten_lists,
    map_batches,
    find_run_bounds,
    iter_slices,
)
from playmart.llm.corpus import (
    drop_null_ids,
    materialize_with_broadcast_hint,
    null_to_empty,
    quoted_columns,
    unique_column_name,
)
from playmart.llm.words import GOLDEN_GAMMA, WordBatch
from playmart.operators.joins import lookup_join

# Perfect difference sets keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}

# Batch status: whether a document is the only, first or a later one in its batch with a given hash.
ALONE, FIRST, LATER = range(3)

RESULT_COLUMNS = ("text", "n_words", "n_removed", "removed_spans")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,stop:long>>"


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor positions and length for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The largest period that keeps anchors over a third of a window, so they are selective."""
        return max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * self.window)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: WordBatch) -> np.ndarray:
        """Return the word indices where anchors start, skipping texts shorter than a window."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = _find_ngram_starts(words, self.anchor_words)
        doc_indices = words.owners[starts]
        residues = (starts - words.bounds[doc_indices]) % self.period
        return starts[in_cover[residues] & (words.counts >= self.window)[doc_indices]]

    def windows_around(self, words: WordBatch, anchors: np.ndarray) -> np.ndarray:
        """Return the starting word index of each window that contains one of the ``anchors``."""
        min_starts = np.maximum(anchors - self.period + 1, 0)
        near_anchor = _coverage_mask(len(words.starts), min_starts, anchors + 1)
        starts = _find_ngram_starts(words, self.window)
        return starts[near_anchor[starts]]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window``
    consecutive words and is matched against the original input. Repeats within a document are kept.

    Adds ``n_words``, ``n_removed`` and ``removed_spans``, a list of zero-based ``[start, stop)``
    word ranges. A span is removed with its trailing whitespace, or its leading whitespace at the
    end of a text. Everything else is preserved, so null, empty and short texts are unchanged. Rows
    with a null id are dropped. Rows that share an id are all returned and are not deduplicated
    against each other.
    """
    result_col = unique_column_name(docs, "_result")
    fields = {name: F.col(result_col)[name] for name in RESULT_COLUMNS}
    return (
        _with_dedup_result(docs, window, result_col)
        .withColumns(fields)
        .drop(result_col)
    )


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows that lose all words."""
    result_col = unique_column_name(docs, "_result")
    n_words = F.col(result_col)["n_words"]
    n_removed = F.col(result_col)["n_removed"]
    remaining = _with_dedup_result(docs, window, result_col).filter(
        (n_removed == 0) | (n_removed < n_words)
    )
    return remaining.withColumn("text", F.col(result_col)["text"]).drop(result_col)


def _with_dedup_result(docs: DataFrame, window: int, result_col: str) -> DataFrame:
    """Drop rows with a null id and add ``RESULT_COLUMNS`` as a struct named ``result_col``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    config = AnchorConfig(window)
    docs = drop_null_ids(docs)
    duplicate_col = unique_column_name(docs, "_copy")
    hashes_col = unique_column_name(docs, "_hashes")
    flagged = docs.join(
        _find_exact_duplicates(docs).withColumn(duplicate_col, F.lit(True)),
        "doc_id",
        "left",
    )
    # Null out exact duplicates instead of filtering, so both joins below reuse one text shuffle.
    original_text = F.when(F.isnull(duplicate_col), F.col("text")).alias("text")
    shared_anchors = _find_shared_anchors(
        flagged.select("doc_id", original_text), config
    )
    candidates = flagged.join(
        shared_anchors.withColumnRenamed("hashes", hashes_col), "doc_id"
    )
    candidates = candidates.select(
        "doc_id", original_text, F.col(hashes_col).alias("hashes")
    )
    repeated_windows = _find_repeated_windows(candidates, config).withColumnRenamed(
        "hashes", hashes_col
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate(
        texts: pa.Array, window_hashes: pa.Array, is_duplicate: pa.Array
    ) -> pa.Array:
        chunks = [
            _remove_spans(texts[rows], window_hashes[rows], is_duplicate[rows], window)
            for rows in iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    result = deduplicate.asNondeterministic()(
        "text", hashes_col, F.isnotnull(duplicate_col)
    )
    with_hashes = flagged.join(repeated_windows, "doc_id", "left")
    return with_hashes.select(*quoted_columns(docs), result.alias(result_col))


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ids whose full text also occurs under a smaller id. Their windows need no hashing."""
    digest = F.unhex(F.sha2(null_to_empty("text"), 256))
    digests = (
        docs.groupBy("doc_id")
        .agg(F.min(digest).alias("digest"), F.count("*").alias("rows"))
        .filter("rows = 1")
        .drop("rows")
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = lookup_join(digests, min_ids, "digest", "inner").filter(
        "doc_id > first"
    )
    return materialize_with_broadcast_hint(duplicates.select("doc_id"))


def _find_shared_anchors(texts: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return each document's anchor ``hashes`` that also occur in another document."""

    def hash_anchors(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        words = WordBatch.of(batch["text"])
        starts = config.anchors(words)
        return words.owners[starts], words.run_hashes(starts, config.anchor_words)

    anchors = _collect_hash_occurrences(texts, hash_anchors, ["hash"])
    is_shared = (F.col("standing") != ALONE) | (
        F.count("*").over(_hash_partition_window(["hash"])) > 1
    )
    return _collect_hashes(anchors, is_shared)


def _find_repeated_windows(candidates: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return each document's window ``hashes`` that also occur under a smaller id."""

    def hash_windows(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        words = WordBatch.of(batch["text"])
        shared_anchors = _filter_ngrams_by_hash(
            words, config.anchors(words), config.anchor_words, batch["hashes"]
        )
        starts = config.windows_around(words, shared_anchors)
        hash_halves = (words.run_hashes(starts, config.window, seed) for seed in (0, 1))
        return words.owners[starts], *hash_halves

    hash_cols = ["hash", "second_hash"]
    windows = _collect_hash_occurrences(candidates, hash_windows, hash_cols)
    min_doc_id = F.min("doc_id").over(_hash_partition_window(hash_cols))
    return _collect_hashes(
        windows, (F.col("standing") == LATER) | (F.col("doc_id") > min_doc_id)
    )


def _collect_hash_occurrences(
    texts: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    hash_cols: list[str],
) -> DataFrame:
    """Return each document's distinct hashes, with their batch status in ``standing``.

    Rows are sorted first so that a retried task produces the same batches.
    """

    def hash_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            chunks, num_buffered = [], 0
            for rows in iter_slices(batch["text"]):
                doc_indices, *hashes = hash_fn(batch[rows])
                doc_ids = batch["doc_id"][rows].to_numpy().astype(np.int64)[doc_indices]
                chunks.append(
                    np.stack([doc_ids, *(half.view(np.int64) for half in hashes)])
                )
                num_buffered += len(doc_ids)
                if num_buffered >= 1 << 19 or rows.stop == len(batch):
                    yield _with_batch_status(np.concatenate(chunks, axis=1))
                    chunks, num_buffered = [], 0

    key_schema = ", ".join(f"{name} long" for name in ["doc_id", *hash_cols])
    return map_batches(
        texts.sortWithinPartitions("doc_id"),
        hash_batches,
        f"{key_schema}, standing byte",
    )


def _with_batch_status(occurrences: np.ndarray) -> Sequence[np.ndarray]:
    """Deduplicate the array's columns and add their batch status. Row 0 is ids, the rest hashes."""
    occurrences = occurrences[:, np.lexsort(occurrences[:2])]
    occurrences = occurrences[:, find_run_bounds(*occurrences)[:-1]]
    bounds = find_run_bounds(*occurrences[1:])
    statuses = np.full(occurrences.shape[1], LATER, np.int8)
    statuses[bounds[:-1]] = np.where(np.diff(bounds) > 1, FIRST, ALONE)
    return *occurrences, statuses


def _hash_partition_window(hash_cols: list[str]) -> Window:
    """Return a window spec that groups the first occurrence of a hash from each batch.

    ``LATER`` rows are also partitioned by document to avoid skew. Otherwise a passage found in a
    third of all documents would send them all to one task.
    """
    return Window.partitionBy(
        *hash_cols, F.when(F.col("standing") == LATER, F.col("doc_id"))
    )


def _collect_hashes(occurrences: DataFrame, condition: Column) -> DataFrame:
    matches = occurrences.select("doc_id", "hash", condition.alias("chosen")).filter(
        "chosen"
    )
    return matches.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _remove_spans(
    texts: pa.Array, hashes: pa.Array, is_duplicate: pa.Array, window: int
) -> pa.StructArray:
    """Remove windows in ``hashes`` (all windows for exact duplicates) and return result structs."""
    words = WordBatch.of(texts)
    window_starts = _find_ngram_starts(words, window)
    in_duplicate = is_duplicate.to_numpy(zero_copy_only=False)[
        words.owners[window_starts]
    ]
    repeated_starts = np.concatenate(
        [
            window_starts[in_duplicate],
            _filter_ngrams_by_hash(words, window_starts, window, hashes),
        ]
    )
    is_removed = _coverage_mask(
        len(words.starts), repeated_starts, repeated_starts + window
    )
    bounds = find_run_bounds(is_removed, words.owners)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    stops = bounds[1:][is_removed[bounds[:-1]]]
    doc_indices = words.owners[starts]
    doc_starts = words.bounds[doc_indices]
    doc_stops = words.bounds[doc_indices + 1]

    at_end = stops == doc_stops
    trim_leading_space = at_end & (starts > doc_starts)
    byte_starts = np.where(
        trim_leading_space, words.ends[starts - 1], words.starts[starts]
    )
    byte_stops = np.where(at_end, words.ends[stops - 1], words.starts[stops - at_end])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.offsets[1:] - 1] = False
    for start, stop in zip(byte_starts.tolist(), byte_stops.tolist()):
        keep_mask[start:stop] = False
    sizes = (
        np.diff(words.offsets)
        - 1
        - _sum_by_group(doc_indices, byte_stops - byte_starts, len(texts))
    )
    deduped_texts = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(sizes_to_bounds(sizes).astype(np.int32)),
        pa.py_buffer(np.frombuffer(words.data, np.uint8)[keep_mask]),
        pa.py_buffer(np.packbits(texts.is_valid().to_numpy(False), bitorder="little")),
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        ),
    )
    columns = [
        deduped_texts,
        words.counts,
        _sum_by_group(doc_indices, stops - starts, len(texts)),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, RESULT_COLUMNS)


def _filter_ngrams_by_hash(
    words: WordBatch, starts: np.ndarray, length: int, hash_lists: pa.Array
) -> np.ndarray:
    """Filter ``starts`` to the n-grams whose hash is in their own document's hash list."""
    starts = starts[
        hash_lists.is_valid().to_numpy(zero_copy_only=False)[words.owners[starts]]
    ]
    hashes, doc_indices = flatten_lists(hash_lists)
    if not len(hashes):
        return starts[:0]
    target_keys = np.sort(
        hashes.view(np.uint64) + doc_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    keys = (
        words.run_hashes(starts, length)
        + words.owners[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    return starts[
        target_keys.take(np.searchsorted(target_keys, keys), mode="clip") == keys
    ]


def _find_ngram_starts(words: WordBatch, length: int) -> np.ndarray:
    """Return the start index of each n-gram of ``length`` words that fits within its text."""
    return np.flatnonzero(
        np.arange(len(words.starts)) + length <= words.bounds[1:][words.owners]
    )


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)
