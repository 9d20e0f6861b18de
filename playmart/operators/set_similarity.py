"""Set similarity self-join: generate candidates from each set's rarest elements, then verify them.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). It has no false negatives and works the same way at any scale. Sets are
represented as one row per element throughout, so no set has to fit into a single row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.pairs import generate_member_pairs, filter_shared_groups
from playmart.operators.sequences import with_running_total
from playmart.storage.scratch import materialize


def find_similar_sets(
    elements: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find the set pairs ``a`` < ``b`` whose Jaccard similarity is at least ``threshold``.

    Args:
        elements: Rows of ``set`` and ``element``. Duplicates are ignored.
        min_size: Minimum set size. Smaller sets are ignored.

    Returns:
        ``a``, ``b``, and their exact intersection size (``shared``) and similarity (``jaccard``).
    """
    elements = materialize(elements.distinct())
    sets = materialize(_assign_representatives(elements, min_size))
    representatives = sets.filter(F.col("set") == F.col("delegate")).select(
        "set", "size"
    )
    candidates = _generate_candidates(
        lookup_join(elements, representatives, "set", "inner"), threshold
    )
    self_pairs = representatives.select("set", "set", "size", F.lit(1.0)).toDF(
        "a", "b", "shared", "jaccard"
    )
    pairs = _verify_candidates(candidates, elements, threshold).unionByName(self_pairs)

    for side in ("a", "b"):
        sets_by_representative = sets.select("delegate", "set").toDF(
            side, f"set_{side}"
        )
        pairs = lookup_join(pairs, sets_by_representative, side, "inner")
    return pairs.filter("a != b OR set_a < set_b").select(
        F.least("set_a", "set_b").alias("a"),
        F.greatest("set_a", "set_b").alias("b"),
        "shared",
        "jaccard",
    )


def _assign_representatives(elements: DataFrame, min_size: int) -> DataFrame:
    """Return each set with its size and the ``delegate`` representing all identical sets.

    Identical sets are detected by their size and an order-independent 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "element")) for salt in ("high", "low")]
    sets = (
        elements.groupBy("set")
        .agg(F.count("*").alias("size"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("size") >= min_size)
    )
    representatives = sets.groupBy("size", "fingerprint").agg(
        F.min("set").alias("delegate")
    )
    return lookup_join(sets, representatives, ["size", "fingerprint"], "inner").drop(
        "fingerprint"
    )


def _generate_candidates(elements: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs ``a`` and ``b`` with their sizes, smaller set first.

    With elements sorted by ascending frequency, the overlap of two sets is bounded by the shorter
    suffix starting at their first common element. That bound must meet the threshold, so frequent
    elements, which sort last, generate no candidates.
    """
    with_frequency = lookup_join(
        elements, elements.groupBy("element").count(), "element"
    )
    ranked = with_running_total(with_frequency, ["set"], ["count", "element"], F.lit(1))
    suffix_length = (F.col("size") - F.col("running_total") + 1).alias("from_here_on")
    prefixes = ranked.filter(suffix_length / F.col("size") >= threshold).select(
        F.col("element").alias("group"),
        F.struct("size", "set", suffix_length).alias("member"),
    )
    max_overlap = F.least("a.from_here_on", "b.from_here_on")
    return (
        generate_member_pairs(materialize(filter_shared_groups(prefixes)))
        .filter(
            max_overlap / (F.col("a.size") + F.col("b.size") - max_overlap) >= threshold
        )
        .selectExpr("a.set AS a", "b.set AS b", "a.size AS size_a", "b.size AS size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates that meet the threshold, probing with the smaller set's elements."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    elements_a = lookup_join(
        candidates, elements.withColumnRenamed("set", "a"), "a", "inner"
    )
    return (
        lookup_join(
            elements_a,
            elements.withColumnRenamed("set", "b"),
            ["b", "element"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", F.col("shared") / (size_a + size_b - F.col("shared")))
        .filter(F.col("jaccard") >= threshold)
        .drop("size_a", "size_b")
    )
