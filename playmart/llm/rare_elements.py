"""Prefix filtering: split large groups of similar sets by rare elements without losing matches.

Pages that share a long template all become candidates, although few are near duplicates. With
elements ranked by descending frequency, two sets that share ``n`` elements must share one with rank
``n`` or greater in both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Template elements rank first, so on their own they generate very few candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Elements found in more than this fraction of an input group share one output group, to avoid
# replicating its members once per element.
_COMMON_ELEMENT_FRACTION = 1 / 16


def group_by_rare_elements(
    sets: DataFrame, memberships: DataFrame, threshold: float
) -> DataFrame:
    """Return ``group``, ``node``, ``leads`` and ``attracts`` for sets that may have a match.

    ``sets`` holds each ``node`` and its distinct ``elements``. ``memberships`` holds each node's
    ``weight``, its ``group`` and that group's ``size``. Any two sets whose Jaccard similarity
    reaches ``threshold`` share an output group in which both have ``leads`` set or one has
    ``attracts`` set. ``attracts`` implies ``leads``.
    """
    prefixes = materialize(
        _select_prefix_elements(sets, threshold).join(memberships, "node")
    )
    is_leader = F.col("longest_partner") >= F.col("length")
    is_common = F.max(
        F.col("holders") * F.col("weight") > _COMMON_ELEMENT_FRACTION * F.col("size")
    )
    node_set_hash = F.bit_xor(F.xxhash64("node"))
    groups = prefixes.groupBy("element").agg(
        F.when(is_common, F.min("group")).otherwise(node_set_hash).alias("group"),
        (F.max(is_leader) & (F.count("*") > 1)).alias("may_link"),
    )
    postings = prefixes.select("element", "node", "length", "longest_partner")
    members = materialize(
        lookup_join(postings, groups.filter("may_link"), "element", "inner")
        .groupBy("group", "node", "length")
        .agg(F.max("longest_partner").alias("longest_partner"))
    )
    max_match_length = F.max(
        F.when(is_leader, 0).otherwise(F.col("longest_partner"))
    ).alias("sought")
    can_match_non_leader = is_leader & (F.col("length") <= F.col("sought"))
    members_with_limit = lookup_join(
        members, members.groupBy("group").agg(max_match_length), "group", "inner"
    )
    return members_with_limit.select(
        "group",
        "node",
        is_leader.alias("leads"),
        can_match_non_leader.alias("attracts"),
    )


def _select_prefix_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Select the elements that could be the rarest one a set shares with a matching set.

    That element's rank bounds the overlap, and therefore the matching set's maximum length
    (``longest_partner``).
    """
    postings = sets.select(
        "node",
        F.size("elements").alias("length"),
        F.explode("elements").alias("element"),
    )
    frequencies = (
        postings.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "element")
    )
    # Force a sort-merge join: Spark estimates both sides from the number of sets, and would
    # otherwise broadcast all the exploded elements.
    ranked = lookup_join(
        postings, frequencies.hint("merge"), "element", "inner"
    ).withColumn("rank", rank)
    max_union_size = F.floor(F.col("rank") / threshold + 1e-6)
    max_match_length = (max_union_size + F.col("rank") - F.col("length")).alias(
        "longest_partner"
    )
    prefixes = ranked.filter(max_union_size >= F.col("length"))
    return prefixes.select("node", "element", "holders", "length", max_match_length)
