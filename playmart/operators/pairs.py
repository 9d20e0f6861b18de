"""Skew-resistant generation of member pairs that co-occur in groups.

Membership DataFrames have the columns ``group`` and ``member`` and contain no duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, repartition_for_fanout, union_by_name
from playmart.operators.ranking import top_k_per_group
from playmart.storage.scratch import materialize

# Groups with more members than this count as large and are split into blocks of about this size.
BLOCK_MEMBERS = 200

_MEMBERSHIP_COLUMNS = ["group", "member"]


def filter_shared_groups(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of groups with more than one member and add the group ``size``."""
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(memberships, group_sizes, "group", "inner")


def is_large_group() -> Column:
    """Return whether a ``filter_shared_groups`` row is in a group too large to pair directly."""
    return F.col("size") > BLOCK_MEMBERS


def generate_member_pairs(memberships: DataFrame) -> DataFrame:
    """Generate member pairs ``a`` < ``b``, once per common group, from ``filter_shared_groups`` rows.

    Each pair of blocks in a group has its own join key, which spreads a large group evenly across
    tasks. Callers should first filter to the groups whose pairs are actual candidates.
    """
    num_blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    block_id = F.pmod(F.xxhash64("member"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = ["group", "block_a", "block_b"]
    left = memberships.select("group", block_id, all_block_ids, "member").toDF(
        *join_keys, "a"
    )
    right = memberships.select("group", all_block_ids, block_id, "member").toDF(
        *join_keys, "b"
    )
    return (
        repartition_for_fanout(left, *join_keys)
        .join(right, join_keys)
        .filter("a < b")
        .select("a", "b")
    )


def find_frequent_pairs(memberships: DataFrame, min_groups: int) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share at least ``min_groups`` groups, counted in ``groups``.

    The result is exact, but avoids expanding large groups where possible. Each member is excluded
    from pair generation in its ``min_groups - 1`` largest large groups. A frequent pair is still
    generated from its smallest common group, and is then looked up in the skipped groups.
    """
    with_sizes = materialize(filter_shared_groups(memberships))
    large_groups = with_sizes.filter(is_large_group())
    if large_groups.isEmpty():
        pair_counts = _count_pairs(with_sizes)
    else:
        skipped = top_k_per_group(
            large_groups, ["member"], [F.desc("size"), "group"], min_groups - 1
        )
        skipped = skipped.select(_MEMBERSHIP_COLUMNS)
        retained = lookup_join(with_sizes, skipped, _MEMBERSHIP_COLUMNS, "left_anti")
        candidates = materialize(_count_pairs(retained))
        skipped_counts = [
            _join_common_groups(candidates, "a", skipped, "b", large_groups),
            _join_common_groups(candidates, "b", skipped, "a", retained),
        ]
        pair_counts = (
            union_by_name([candidates, *skipped_counts])
            .groupBy("a", "b")
            .agg(F.sum("groups").alias("groups"))
        )
    return pair_counts.filter(F.col("groups") >= min_groups)


def _count_pairs(memberships: DataFrame) -> DataFrame:
    return (
        generate_member_pairs(memberships)
        .groupBy("a", "b")
        .agg(F.count("*").alias("groups"))
    )


def _join_common_groups(
    pairs: DataFrame,
    left_col: str,
    left_groups: DataFrame,
    right_col: str,
    right_groups: DataFrame,
) -> DataFrame:
    """Return one row per pair and common group, using the memberships given for each side."""
    expanded = lookup_join(
        pairs,
        left_groups.select(_MEMBERSHIP_COLUMNS).toDF("group", left_col),
        left_col,
        "inner",
    )
    right_memberships = right_groups.select(_MEMBERSHIP_COLUMNS).toDF(
        "group", right_col
    )
    common_groups = lookup_join(
        expanded, right_memberships, ["group", right_col], "left_semi"
    )
    return common_groups.select("a", "b", F.lit(1).alias("groups"))
