"""Find the linked members of each candidate group without materializing all pairs.

Members are compared in tiles of bounded size, and each tile emits only a spanning forest of its
links. A small group fits in one tile. A large group is hash-partitioned across many, with two
pivots replicated to each: the smallest member, which is often the original, and a sampled member,
which is likely to be representative. Members connected to the better pivot are resolved, since
further links between them cannot change the components, so a huge group of near-duplicates takes
linear work. The remaining unlinked members are then compared with all others, tile by tile. This is
linear as long as they are few, and callers can supply a payload-specific linker for groups that
have many. No link is lost, and no task holds an entire large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import Batches, enumerate_groups, map_batches, rebatch_by_key
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join, repartition_for_fanout
from playmart.storage.scratch import materialize

TILE_ROWS = 128

# A group is sparse if its unlinked members exceed this many tiles. Each costs a copy of the group.
MOST_LOOSE_TILES = 16

Pairs = tuple[np.ndarray, np.ndarray]

# Takes the payloads and bounds of several tiles and returns the linked row pairs within each tile.
LinkFinder = Callable[[pa.Array, np.ndarray], Pairs]

# Takes the members of sparse groups and returns their links as two node columns.
LargeGroupLinker = Callable[[DataFrame], DataFrame]


def filter_multi_node_groups(
    memberships: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Keep the rows of groups with multiple nodes, adding each group's ``size`` and pivots.

    ``memberships`` has ``group`` and ``node`` columns. A member with a large payload can be given a
    ``weight``: the number of tile rows it occupies, up to half a tile.

    Memberships are usually exploded from far fewer rows, so Spark underestimates their size. It
    would broadcast gigabytes as if they were a few megabytes, so a sort-merge join is forced.
    """
    weighted = memberships.withColumn("weight", F.lit(1) if weight is None else weight)
    group_stats = weighted.groupBy("group").agg(
        F.sum("weight").alias("size"),
        F.min("node").alias("first_pivot"),
        F.min_by("node", F.xxhash64("node", "group")).alias("drawn_pivot"),
        F.count("*").alias("members"),
    )
    multi_node_groups = group_stats.filter("members > 1").drop("members")
    return lookup_join(weighted, multi_node_groups.hint("merge"), "group", "inner")


def linked_classes(
    members: DataFrame,
    find_links: LinkFinder,
    tile_rows: int = TILE_ROWS,
    link_scattered: LargeGroupLinker | None = None,
) -> DataFrame:
    """Map each linked ``node`` to its ``component``: the smallest node, which has no row itself.

    ``members`` has the columns from ``filter_multi_node_groups`` plus each node's ``payload``. If it
    also has ``leads`` and ``attracts`` flags, every link must have ``leads`` set on both endpoints
    or ``attracts`` set on at least one.
    """
    members = materialize(members)
    num_chunks = F.ceil(F.col("size") / tile_rows)
    tiles = F.when(_pivot_bits() > 0, F.sequence(F.lit(0), num_chunks - 1))
    tiled = members.withColumn(
        "tile", F.explode(tiles.otherwise(F.array(_chunk_id(num_chunks))))
    )
    roots = materialize(_find_tile_roots(tiled, find_links, F.col("size") > tile_rows))
    links = roots.select("node", "root")

    large_group_roots = roots.filter(F.isnotnull("group"))
    if (
        large_group_roots.isEmpty()
        or (
            unlinked := materialize(_find_unlinked_members(large_group_roots))
        ).isEmpty()
    ):
        return connected_components(links)
    large_groups = members.filter(F.col("size") > tile_rows)
    if "leads" in members.columns:
        unlinked = materialize(
            _select_smaller_side(
                unlinked, _find_flagged_members(unlinked, large_groups)
            )
        )
    if (
        link_scattered
        and not (sparse_groups := _find_sparse_groups(unlinked, tile_rows)).isEmpty()
    ):
        links = links.union(
            link_scattered(
                lookup_join(large_groups, sparse_groups, "group", "left_semi")
            )
        )
        unlinked = lookup_join(unlinked, sparse_groups, "group", "left_anti")
    extra_roots = _find_tile_roots(
        _build_unlinked_tiles(large_groups, unlinked, tile_rows),
        find_links,
        F.lit(False),
    )
    return connected_components(links.union(extra_roots.select("node", "root")))


def _pivot_bits() -> Column:
    return F.expr("int(node = first_pivot) + 2 * int(node = drawn_pivot)")


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_chunks)


def _find_unlinked_members(roots: DataFrame) -> DataFrame:
    """Return members connected to neither their group's better pivot nor a pivot linked to it."""
    pivot_bits = F.col("reaches")
    best_pivot = F.when(
        F.count_if(pivot_bits == 1) >= F.count_if(pivot_bits == 2), 1
    ).otherwise(2)
    resolved_mask = (
        F.when(F.max(pivot_bits) == 3, 3).otherwise(best_pivot).alias("settling")
    )
    joined = lookup_join(
        roots, roots.groupBy("group").agg(resolved_mask), "group", "inner"
    )
    unlinked = joined.filter(pivot_bits.bitwiseAND(F.col("settling")) == 0)
    return unlinked.select("group", "node", "weight").distinct()


def _find_flagged_members(unlinked: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Return unlinked members flagged ``leads`` and all members flagged ``attracts``."""
    unlinked_leads = unlinked.join(
        large_groups.filter("leads"), ["group", "node"], "left_semi"
    )
    return unlinked_leads.unionByName(
        large_groups.filter("attracts").select(unlinked.columns)
    ).distinct()


def _select_smaller_side(unlinked: DataFrame, flagged: DataFrame) -> DataFrame:
    """Select the side with less total weight in each group. Either covers all remaining links."""
    sides = unlinked.withColumn("side", F.lit(1)).union(
        flagged.withColumn("side", F.lit(-1))
    )
    smaller_side = (
        F.when(F.sum(F.col("side") * F.col("weight")) > 0, -1)
        .otherwise(1)
        .alias("side")
    )
    selected_sides = sides.groupBy("group").agg(smaller_side)
    return lookup_join(sides, selected_sides, ["group", "side"], "left_semi").drop(
        "side"
    )


def _find_sparse_groups(unlinked: DataFrame, tile_rows: int) -> DataFrame:
    totals = unlinked.groupBy("group").agg(F.sum("weight").alias("loose"))
    return totals.filter(F.col("loose") > MOST_LOOSE_TILES * tile_rows).select("group")


def _build_unlinked_tiles(
    large_groups: DataFrame, unlinked: DataFrame, tile_rows: int
) -> DataFrame:
    """Build a tile for each pair of a group's chunks in which at least one chunk is unlinked.

    Unlinked chunks are numbered before resolved ones.
    """
    counts = unlinked.groupBy("group").agg(F.sum("weight").alias("loose"))
    flags = unlinked.select("group", "node", F.lit(True).alias("is_loose"))
    members = lookup_join(large_groups, counts, "group", "inner").join(
        flags, ["group", "node"], "left"
    )
    unlinked_chunks = F.ceil(F.col("loose") / tile_rows)
    resolved_chunks = F.greatest(
        F.ceil((F.col("size") - F.col("loose")) / tile_rows), F.lit(1)
    )
    is_unlinked = F.isnotnull("is_loose")
    chunk_id = F.when(is_unlinked, _chunk_id(unlinked_chunks)).otherwise(
        unlinked_chunks + _chunk_id(resolved_chunks)
    )
    num_paired_chunks = unlinked_chunks + F.when(
        is_unlinked, resolved_chunks
    ).otherwise(0)
    return (
        members.withColumn("own", chunk_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)))
        .filter("own != other")
        .withColumn(
            "tile", F.array(F.least("own", "other"), F.greatest("own", "other"))
        )
    )


def _find_tile_roots(
    tiled: DataFrame, find_links: LinkFinder, always_emit: Column
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node connected to it within a tile.

    Members matching ``always_emit`` are all returned, including roots, with their ``group`` and a
    bitmask of the pivots they are connected to.
    """

    def find_roots(batches: Batches) -> Iterator[Sequence]:
        for batch, bounds in rebatch_by_key(batches, "tile"):
            roots = _label_components(len(batch), *find_links(batch["payload"], bounds))
            pivot_bits = np.zeros(len(batch), np.int32)
            np.bitwise_or.at(pivot_bits, roots, batch["pivot_bits"].to_numpy())
            emit_mask = batch["group"].is_valid().to_numpy(False) | (
                roots < np.arange(len(batch))
            )
            columns = (
                batch.select(["node", "group", "weight"]).filter(emit_mask).columns
            )
            yield *columns, batch["node"].take(roots[emit_mask]), pivot_bits[
                roots[emit_mask]
            ]

    rows = tiled.select(
        F.xxhash64("group", "tile").alias("tile"),
        F.when(always_emit, F.col("group")).alias("group"),
        _pivot_bits().alias("pivot_bits"),
        "node",
        "weight",
        "payload",
    )
    schema = "node long, group long, weight long, root long, reaches int"
    return map_batches(
        repartition_for_fanout(rows, "tile").sortWithinPartitions("tile", "node"),
        find_roots,
        schema,
    )


def find_linked_pairs(
    bounds: np.ndarray, is_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Pairs:
    """Return the row pairs within each tile that satisfy ``is_linked``, evaluated in batches."""
    rows = np.arange(bounds[-1])
    num_preceding = rows - np.repeat(bounds[:-1], np.diff(bounds))
    matches = []
    for batch in np.array_split(rows, 1 + num_preceding.sum() // 16_384):
        row_indices, offsets = enumerate_groups(num_preceding[batch])
        pairs = np.stack([batch[row_indices], batch[row_indices] - 1 - offsets])
        matches.append(pairs[:, is_linked(*pairs)])
    return tuple(np.concatenate(matches, axis=1))


def _label_components(rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    roots = np.arange(rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
