"""SimHash fingerprinting and near-duplicate clustering by Hamming distance.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
Many variants of one text form a dense group of fingerprints (a "cloud") that no table can split.
These are linked in linear time through intermediate points between them and the group's centroid.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import configure_workers, iter_slices
from playmart.llm.corpus import null_to_empty
from playmart.llm.linking import (
    Pairs,
    linked_classes,
    find_linked_pairs,
    filter_multi_node_groups,
)
from playmart.llm.words import WordBatch, lowercase_texts
from playmart.operators.joins import lookup_join, repartition_for_fanout, union_by_name
from playmart.storage.scratch import materialize

BITS = 64

# Lookup table from byte value to per-bit signs: +1 if the bit is set, otherwise -1.
_SIGNS = np.where((np.arange(256)[:, None] >> np.arange(8)) & 1, 1.0, -1.0)


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None, shingle_size: int = 5
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of ``text``, or one per output-to-input entry in ``columns``.

    Texts are lowercased and split into shingles of ``shingle_size`` words; a shorter text is a
    single shingle. Each shingle's hash votes on every bit, weighted by its log-scaled count. Ties
    give a 0 bit, so null, empty and blank texts have fingerprint 0. Duplicate rows and rows with
    a null id get no special handling.
    """
    configure_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            fingerprints_of(texts[rows], shingle_size) for rows in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    column_map = columns or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint(text_col) for name, text_col in column_map.items()}
    )


def fingerprints_of(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute fingerprints for a slice of texts. Integer weights keep sums order-independent."""
    doc_indices, hashes, counts = WordBatch.of(lowercase_texts(texts)).shingles(
        shingle_size
    )
    weights = np.frexp(counts)[1].astype(float)
    bin_offsets = doc_indices * 256
    votes = [
        np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _SIGNS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def likeness(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1.0 - F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col))) / BITS


def table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the bit mask that selects each permuted table's prefix.

    ``radius`` differing bits leave at least ``num_blocks - radius`` blocks unchanged, so there is
    one table per combination of that many blocks. More blocks mean more tables, fewer candidates.
    """
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than bits"
        )
    bounds = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations([b - a for a, b in zip(bounds, bounds[1:])], num_blocks - radius),
    )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def fingerprint_classes(
    docs: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``class_id``, the minimum ``doc_id`` in its cluster.

    Clusters are the connected components of fingerprints within Hamming distance ``radius``. Null
    fingerprints are dropped, and a cluster with only null ids has a null ``class_id``.
    """
    masks = table_masks(radius, num_blocks)
    nodes = materialize(
        docs.filter(F.isnotnull("fingerprint"))
        .groupBy(F.col("fingerprint").alias("node"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask))) for mask in masks
    ]
    bucketed = repartition_for_fanout(nodes, "node").select(
        F.explode(F.array(*bucket_keys)).alias("group"), "node"
    )

    def find_pairs_within_radius(payloads: pa.Array, bounds: np.ndarray) -> Pairs:
        bits = payloads.to_numpy().view(np.uint64)
        return find_linked_pairs(
            bounds, lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= radius
        )

    candidates = filter_multi_node_groups(bucketed).withColumn("payload", F.col("node"))
    components = linked_classes(
        candidates,
        find_pairs_within_radius,
        link_scattered=partial(_cloud_links, radius),
    )
    clustered = nodes.join(components, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    class_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(clustered, class_ids, "component").selectExpr(
        "node AS fingerprint", "class_id"
    )


def _cloud_links(radius: int, clouds: DataFrame) -> DataFrame:
    """Build edges that connect all fingerprints in a ``group`` within ``radius`` of each other.

    Wherever two fingerprints differ, exactly one differs from the centroid, so they reach a common
    point after at most ``radius`` bit flips towards it. Both link to the node nearest that point.
    """
    levels = [
        _off_centre(clouds).selectExpr("node", "bits", "node AS point", "0 AS flips")
    ]
    for flips in range(1, radius + 1):
        exploded = levels[-1].select("*", F.posexplode("bits").alias("at", "bit"))
        remaining_bits = F.slice("bits", F.col("at") + 2, BITS).alias("bits")
        point = F.col("point").bitwiseXOR(F.col("bit")).alias("point")
        levels.append(
            exploded.select("node", remaining_bits, point, F.lit(flips).alias("flips"))
        )
    points = union_by_name(levels).drop("bits")
    nearest = F.min(F.struct("flips", "node")).alias("nearest")
    nearest_by_point = (
        points.filter(2 * F.col("flips") <= radius).groupBy("point").agg(nearest)
    )
    candidates = lookup_join(points, nearest_by_point, "point", "inner")
    matches = candidates.filter(F.col("flips") + F.col("nearest.flips") <= radius)
    return matches.select("node", F.col("nearest.node").alias("root"))


def _off_centre(clouds: DataFrame) -> DataFrame:
    """Return each ``node`` with masks for the ``bits`` that differ from its group's majority."""
    masks = [F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS)]
    votes = [F.count_if(F.col("node").bitwiseAND(mask) != 0) for mask in masks]
    majority_bits = (
        F.when(2 * n > F.count("*"), mask).otherwise(0) for n, mask in zip(votes, masks)
    )
    centroids = clouds.groupBy("group").agg(sum(majority_bits).alias("centre"))
    diff_mask = F.col("node").bitwiseXOR(F.col("centre"))
    bits = F.filter(
        F.array(*masks), lambda mask: diff_mask.bitwiseAND(mask) != 0
    ).alias("bits")
    with_centroids = lookup_join(
        clouds.select("group", "node"), centroids, "group", "inner"
    )
    return repartition_for_fanout(
        materialize(with_centroids.select("node", bits)), "node"
    )


def compare_revisions(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Compare fingerprints across edits, given ``doc_id``, ``text``, ``edited`` and ``next_id``.

    Returns each row's text length, the SHA-256 of its edited text, both fingerprints in hex, the
    text's similarity to the edited version and to document ``next_id``, and its ``class_id``.
    Ids must be unique. ``near_next`` is null if ``next_id`` matches no document.
    """
    fingerprinted = with_fingerprints(
        docs, {"fingerprint": "text", "edited_fingerprint": "edited"}
    )
    revisions = materialize(
        fingerprinted.select(
            "doc_id",
            "next_id",
            F.length(null_to_empty("text")).cast("long").alias("n_chars"),
            F.sha2(null_to_empty("edited"), 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
        )
    )
    next_docs = revisions.select(
        F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")
    )
    clusters = fingerprint_classes(revisions, radius)
    return lookup_join(
        revisions.join(next_docs, "next_id", "left"), clusters, "fingerprint"
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.format_string("%016x", "edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next").alias("near_next"),
        "class_id",
    )
