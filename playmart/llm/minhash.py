"""Near-duplicate clustering by weighted Jaccard similarity, using DartMinHash signatures.

Each text is represented as a multiset of word shingles. Signatures follow Christiani, "DartMinHash:
Fast Sketching for Weighted Sets" (2020). Candidates are narrowed down in four steps:

1. Deduplicate texts with identical multisets, so exact duplicates add no further cost.
2. Bucket signatures by LSH band and compare the full signatures within each bucket.
3. Connect pairs that could reach the threshold into candidate groups. Only their texts are shuffled.
4. Verify the pairs in each candidate group using exact similarity.

A large group of texts that are similar but mostly below the threshold (e.g. pages sharing a long
template) would make steps 2 and 4 quadratic. It is treated as one candidate group without pairwise
comparison, then split by prefix filtering on its rarest shingles, which loses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import (
    enumerate_groups,
    map_texts,
    find_run_bounds,
    iter_slices,
)
from playmart.llm.corpus import (
    materialize_with_broadcast_hint,
    deduplicate_by_id,
    exclude_ids,
)
from playmart.llm.linking import (
    TILE_ROWS,
    Pairs,
    linked_classes,
    find_linked_pairs,
    filter_multi_node_groups,
)
from playmart.llm.rare_elements import group_by_rare_elements
from playmart.llm.words import GOLDEN_GAMMA, WordBatch, lowercase_texts, mix64
from playmart.operators.joins import lookup_join, repartition_for_fanout
from playmart.storage.scratch import materialize

# Inverse CDF of Poisson(1): maps 16 bits of a cell's hash to the number of darts in that cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype("u1")
_NO_DART = np.iinfo(np.uint64).max
_CELLS_PER_BATCH = 1 << 16

# When sizing tiles, a text counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_size) ** bands``. With
    the defaults, that is one in 4,800 at exactly 0.8 and one in a million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_size: int = 7

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def fewest_agreements(self) -> float:
        """Minimum matching coordinates: four standard deviations below the mean at the threshold."""
        expected = self.coordinates * self.threshold
        return expected - 4 * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    Two texts are connected if the weighted Jaccard similarity of their shingle counts reaches the
    threshold. Texts are lowercased and split on whitespace. A text shorter than a shingle counts as
    one shingle, and null, empty and blank texts form one cluster. Rows with a null id are dropped.
    For duplicate ids, the row with the lexicographically greatest text is used.
    """
    return _build_clusters(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``cluster_near_duplicates``)."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _build_clusters(docs, config).filter("doc_id != class_id"))


def _build_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> Sequence:
        text_indices, strips = build_unit_strips(texts, config.shingle_words)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        digests = [
            xxhash.xxh3_128_digest(strips[a:b]) for a, b in zip(bounds, bounds[1:])
        ]
        sketches = compute_dart_signatures(strips, bounds, config.coordinates).astype(
            np.uint8
        )
        return digests, [sketch.tobytes() for sketch in sketches], np.diff(bounds)

    signatures = materialize(
        map_texts(
            docs, compute_signatures, "digest binary, sketch binary, shingles long"
        )
    )
    representatives = signatures.groupBy("digest", "sketch", "shingles").agg(
        F.min("doc_id").alias("node")
    )
    representatives = materialize(representatives)
    candidates = _find_candidate_groups(representatives, config).join(
        representatives.select("node", "shingles"), "node"
    )
    components = _verify_candidates(candidates, docs, config)
    digest_clusters = representatives.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id")
    )
    return lookup_join(
        signatures.select("doc_id", "digest"), digest_clusters, "digest"
    ).drop("digest")


def _find_candidate_groups(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each ``node`` in an LSH candidate pair, with its connected component as ``group``."""
    band_size = config.band_size
    band = F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    bucket_key = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_size + 1, band_size)
    )
    banded = repartition_for_fanout(signatures, "node").withColumn("band", band)
    buckets = filter_multi_node_groups(banded.select(bucket_key.alias("group"), "node"))

    def find_candidate_pairs(payloads: pa.Array, bounds: np.ndarray) -> Pairs:
        sketch_bytes = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8)
        sketches = sketch_bytes.reshape(len(payloads), -1)
        min_matches = config.fewest_agreements
        return find_linked_pairs(
            bounds,
            lambda a, b: (sketches[a] == sketches[b]).sum(1, "u2") >= min_matches,
        )

    def link_to_first_pivot(large_groups: DataFrame) -> DataFrame:
        return large_groups.select("node", "first_pivot")

    payloads = signatures.select("node", F.col("sketch").alias("payload"))
    components = linked_classes(
        buckets.join(payloads, "node"),
        find_candidate_pairs,
        link_scattered=link_to_first_pivot,
    )
    nodes = F.explode(F.array("node", "component")).alias("node")
    return components.select(F.col("component").alias("group"), nodes).distinct()


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    def find_similar_pairs(texts: pa.Array, bounds: np.ndarray) -> Pairs:
        pairs = [
            start + np.argwhere(np.tril(similarities >= config.threshold, -1))
            for start, stop in zip(bounds, bounds[1:])
            for similarities in [
                weighted_jaccard(texts[start:stop], config.shingle_words)
            ]
        ]
        return tuple(np.concatenate(pairs).T)

    def link_by_rare_strips(large_groups: DataFrame) -> DataFrame:
        return linked_classes(
            _regroup_by_rare_strips(large_groups, config), find_similar_pairs
        )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").alias("payload")
    )
    weight = F.least(
        F.floor(F.col("shingles") / _SHINGLES_PER_ROW) + 1, F.lit(TILE_ROWS // 2)
    )
    members = materialize_with_broadcast_hint(
        filter_multi_node_groups(candidates, weight).drop("shingles")
    )
    return linked_classes(
        texts.join(members, "node"),
        find_similar_pairs,
        link_scattered=link_by_rare_strips,
    )


def _regroup_by_rare_strips(
    large_groups: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Split large, sparsely connected candidate groups by prefix filtering on their rarest strips."""

    def extract_strips(texts: pa.Array) -> Sequence:
        text_indices, strips = build_unit_strips(texts, config.shingle_words)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return [pa.ListArray.from_arrays(bounds, strips.view(np.int64))]

    texts = repartition_for_fanout(
        large_groups.selectExpr("node AS doc_id", "payload AS text"), "doc_id"
    )
    sets = map_texts(texts, extract_strips, "elements array<long>").withColumnRenamed(
        "doc_id", "node"
    )
    memberships = large_groups.select("node", "weight", "group", "size")
    groups = group_by_rare_elements(sets, memberships, config.threshold)
    weighted_groups = materialize(
        groups.join(memberships.select("node", "weight"), "node")
    )
    return filter_multi_node_groups(weighted_groups, F.col("weight")).join(
        large_groups.select("node", "payload"), "node"
    )


def build_unit_strips(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand shingles into unit-weight strips and return each strip's text index and hash.

    A shingle yields one strip per occurrence, so two texts share as many of its strips as the
    smaller of their counts.
    """
    text_indices, hashes, counts = WordBatch.of(lowercase_texts(texts)).shingles(
        shingle_words
    )
    shingle_indices, occurrences = enumerate_groups(counts)
    return text_indices[shingle_indices], mix64(
        hashes[shingle_indices] + occurrences.astype(np.uint64) * GOLDEN_GAMMA
    )


def compute_dart_signatures(
    strips: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum dart rank over each text's strips, for each signature coordinate.

    Dart ranks along each strip follow a Poisson process. The rank axis is split into unit cells,
    and a cell's hash determines its darts and their coordinates. All texts therefore share the same
    darts, and two texts match in a coordinate with probability equal to their weighted Jaccard
    similarity. The scan stops once all of a text's coordinates are filled, which happens sooner for
    higher weights. For ``k`` coordinates, the cost is the weight plus ``k log k``, not their product.
    """
    weights = np.diff(bounds)
    depths = -(
        -int(num_hashes * (math.log(num_hashes) / 2 + 1)) // np.maximum(weights, 1)
    )
    min_ranks = np.full((len(weights), num_hashes), _NO_DART)
    pending, step = np.flatnonzero(weights), 0
    while len(pending):
        cumulative_cells = np.cumsum((weights * depths)[pending])
        for batch in np.split(
            pending, find_run_bounds(cumulative_cells // _CELLS_PER_BATCH)[1:-1]
        ):
            rows, offsets = enumerate_groups(depths[batch])
            layer_texts = batch[rows]
            layer_ranks = (step * depths[layer_texts] + offsets).astype(np.uint64)
            layers, offsets = enumerate_groups(weights[layer_texts])
            cell_strips = strips[bounds[layer_texts][layers] + offsets]
            _update_min_ranks(
                min_ranks, layer_texts[layers], cell_strips, layer_ranks[layers]
            )
        pending = pending[(min_ranks[pending] == _NO_DART).any(axis=1)]
        step = step + 1
    return min_ranks


def _update_min_ranks(
    min_ranks: np.ndarray, texts: np.ndarray, strips: np.ndarray, ranks: np.ndarray
) -> None:
    """Update ``min_ranks`` in place with the darts of each (strip, integer rank) cell.

    Stored ranks are fixed-point values with 40 fractional bits.
    """
    num_hashes = min_ranks.shape[1]
    hashes = mix64(strips + ranks * GOLDEN_GAMMA)
    counts = _POISSON_LOOKUP.take((hashes >> 48).view(np.int64))
    cells, dart_number = np.flatnonzero(counts), 1
    while len(cells):
        darts = mix64(hashes[cells] + np.uint64(dart_number))
        flat_indices = texts[cells] * num_hashes + (
            ((darts >> 40) * num_hashes) >> 24
        ).view(np.int64)
        np.minimum.at(
            min_ranks.ravel(),
            flat_indices,
            (ranks[cells] << 40) | (darts & ((1 << 40) - 1)),
        )
        cells = cells[counts[cells] > dart_number]
        dart_number = dart_number + 1


def weighted_jaccard(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the exact similarity matrix for one tile. Only off-diagonal entries are valid."""
    batches = [
        (span.start, *build_unit_strips(texts[span], shingle_words))
        for span in iter_slices(texts)
    ]
    text_indices = np.concatenate(
        [(start + indices).astype(np.int32) for start, indices, _ in batches]
    )
    strips = np.concatenate([strips for _, _, strips in batches])
    weights = np.bincount(text_indices, minlength=len(texts))
    order = np.argsort(strips)
    doc_freqs = np.diff(find_run_bounds(strips[order]))
    rows = text_indices[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    intersections = np.zeros((len(texts), len(texts)))
    block_width = 4096
    block_bounds = find_run_bounds(columns // block_width)
    for start, stop in zip(block_bounds, block_bounds[1:]):
        has_strip = np.zeros(
            (len(texts), columns[stop - 1] % block_width + 1), np.float32
        )
        has_strip[rows[start:stop], columns[start:stop] % block_width] = 1
        intersections += has_strip @ has_strip.T
    return intersections / np.maximum(weights[:, None] + weights - intersections, 1)
