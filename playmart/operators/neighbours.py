"""Exact maximum inner product search, pruned with per-cell score bounds.

Items are clustered into cells. A cell's centroid and extent give an upper bound on its items'
scores for a query (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012). Each query
first probes its top-ranked cells, then only those whose bound reaches its current k-th score. Only
cell metadata is broadcast; the number of cells affects performance, never the result.

Cells are packed into shards (the ``shelf`` column), and a query is routed to a shard once, however
many of its cells it probes. Large shards are split into item and query tiles to bound task memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k_per_group
from playmart.session import add_package_to_worker_path
from playmart.storage.scratch import materialize

MAX_CELLS = 8_192
TILE_ROWS = 250_000

_INITIAL_PROBE_CELLS = 3
_ROW_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 8_192
_TILE_KEY = ["shelf", "item_tile", "query_tile"]


@dataclass(frozen=True)
class CellIndex:
    """Each cell's centroid and item count, and its items' maximum distance, angle and norm."""

    centres: np.ndarray
    sizes: np.ndarray
    distances: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray

    def only(self, cell_ids: np.ndarray) -> CellIndex:
        return CellIndex(*(column[cell_ids] for column in vars(self).values()))

    def shelves(self) -> np.ndarray:
        """Return each cell's shard ID. A shard holds consecutive cells fitting one tile, or one cell."""
        shard_ids = np.empty(len(self.sizes), np.int32)
        shard_id = 0
        shard_size = 0
        for cell, size in enumerate(self.sizes):
            if shard_size and shard_size + size > TILE_ROWS:
                shard_id, shard_size = shard_id + 1, 0
            shard_ids[cell], shard_size = shard_id, shard_size + size
        return shard_ids

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and cell: the tighter of the ball and cone bounds."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        dot_products = queries @ self.centres.T
        query_angles = _compute_angles(
            dot_products, norms * np.linalg.norm(self.centres, axis=1)
        )
        cone_bound = self.lengths * np.maximum(
            np.cos(np.maximum(query_angles - self.angles, 0)), 0
        )
        tolerance = 1e-6 * self.lengths
        return (
            np.minimum(dot_products + norms * self.distances, norms * cone_bound)
            + norms * tolerance
        )

    def promising(self, queries: np.ndarray, min_items: np.ndarray) -> np.ndarray:
        """Return a mask of each query's top cells by centroid score, enough to cover ``min_items``."""
        ranked_cells = np.argsort(-(queries @ self.centres.T), axis=1)
        preceding_items = (
            self.sizes[ranked_cells].cumsum(axis=1) - self.sizes[ranked_cells]
        )
        ranked_mask = (preceding_items < min_items[:, None]) | (
            np.arange(len(self.sizes)) < _INITIAL_PROBE_CELLS
        )
        probe_mask = np.empty_like(ranked_mask)
        np.put_along_axis(probe_mask, ranked_cells, ranked_mask, axis=1)
        return probe_mask


def find_top_k_items(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` items with ``score`` and ``rank``, or all eligible if fewer.

    Args:
        queries: Rows of ``query`` and ``vector``.
        items: Rows of ``item`` and ``vector``.
        excluded: Distinct pairs of ``query`` and ``item`` that must not be returned.
    """
    add_package_to_worker_path(queries.sparkSession)
    result_schema = StructType([queries.schema["query"], items.schema["item"]]).add(
        "score", "double"
    )
    num_items = items.count()
    if not num_items:
        return queries.sparkSession.createDataFrame(
            [], result_schema.add("rank", "integer")
        )
    clustered_items, cells = cluster_items(
        items, min(math.ceil(math.sqrt(num_items)), MAX_CELLS)
    )

    @F.arrow_udf("array<int>")
    def select_initial_cells(vectors: pa.Array, min_items: pa.Array) -> pa.Array:
        masks = (
            cells.promising(batch, min_items[batch_slice].to_numpy())
            for batch_slice, batch in _iter_matrix_batches(vectors)
        )
        return pa.concat_arrays([_mask_to_indices(mask) for mask in masks])

    def search(query_df: DataFrame, further: bool) -> DataFrame:
        tiled = _build_tiles(
            _build_probes(query_df, cells, further), clustered_items, exclusions, cells
        )
        return _score_tiles(*tiled, cells, further, k, result_schema)

    def keep_top_k(scored: DataFrame) -> DataFrame:
        return top_k_per_group(scored, ["query"], [F.desc("score"), "item"], k)

    exclusions = materialize(
        lookup_join(excluded, clustered_items.select("item", "shelf"), "item", "inner")
    )
    min_candidates = F.coalesce("count", F.lit(0)) + k
    query_df = lookup_join(queries, excluded.groupBy("query").count(), "query")
    query_df = materialize(
        query_df.select(
            "query",
            "vector",
            select_initial_cells("vector", min_candidates).alias("cells"),
        )
    )
    initial_queries = query_df.withColumn("to_beat", F.lit(None).cast("double"))
    initial_top_k = materialize(keep_top_k(search(initial_queries, further=False)))
    thresholds = initial_top_k.filter(F.col("rank") == k).select(
        "query", F.col("score").alias("to_beat")
    )
    query_df = materialize(lookup_join(query_df, thresholds, "query"))
    return keep_top_k(initial_top_k.drop("rank").union(search(query_df, further=True)))


def cluster_items(items: DataFrame, num_cells: int) -> tuple[DataFrame, CellIndex]:
    """Assign each item a ``cell`` and ``shelf`` after two k-means steps from sampled centroids."""
    sampled = items.orderBy(F.xxhash64("item")).limit(num_cells).select("vector")
    centroids = _to_matrix(sampled.toArrow()["vector"])
    mean = F.array(*(F.avg(F.col("vector")[dim]) for dim in range(centroids.shape[1])))
    for _ in range(2):
        means = (
            _assign_cells(items, centroids)
            .groupBy("cell")
            .agg(mean.alias("mean"))
            .toArrow()
        )
        centroids = _to_matrix(means.sort_by("cell")["mean"])
    clustered_items = materialize(_assign_cells(items, centroids))
    extents = clustered_items.groupBy("cell").agg(
        F.count("*"), *map(F.max, ("distance", "angle", "length"))
    )
    cell_ids, *columns = (column.to_numpy() for column in extents.toArrow().columns)
    cell_stats = np.zeros((len(columns), len(centroids)))
    cell_stats[:, cell_ids] = columns
    cells = CellIndex(centroids, *cell_stats)
    shard_id = F.lit(cells.shelves())[F.col("cell")].alias("shelf")
    return clustered_items.select("item", "vector", "cell", shard_id), cells


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("cell int, distance double, angle double, length double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        centroid_norms = np.linalg.norm(centroids, axis=1)
        assignments = [
            (batch @ centroids.T - centroid_norms**2 / 2).argmax(axis=1)
            for _, batch in _iter_matrix_batches(vectors)
        ]
        cell_ids = np.concatenate(assignments).astype(np.int32)
        points = _to_matrix(vectors)
        point_norms = np.linalg.norm(points, axis=1)
        angles = _compute_angles(
            (points * centroids[cell_ids]).sum(axis=1),
            point_norms * centroid_norms[cell_ids],
        )
        columns = [
            cell_ids,
            np.linalg.norm(points - centroids[cell_ids], axis=1),
            angles,
            point_norms,
        ]
        return pa.StructArray.from_arrays(
            columns, ["cell", "distance", "angle", "length"]
        )

    return items.withColumn("place", find_nearest_centroid("vector")).select(
        "item", "vector", "place.*"
    )


def _build_probes(queries: DataFrame, cells: CellIndex, further: bool) -> DataFrame:
    """Return one row per query and shard (``shelf``) in which the query probes a cell."""
    shard_starts = np.flatnonzero(np.diff(cells.shelves(), prepend=-1))
    cell_ids = np.arange(len(cells.sizes))

    @F.arrow_udf("array<int>")
    def select_shards(
        vectors: pa.Array, initial_cells: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        masks = (
            _compute_probe_mask(
                cells,
                cell_ids,
                batch,
                initial_cells[batch_slice],
                thresholds[batch_slice],
                further,
            )
            for batch_slice, batch in _iter_matrix_batches(vectors)
        )
        return pa.concat_arrays(
            [
                _mask_to_indices(np.maximum.reduceat(mask, shard_starts, axis=1))
                for mask in masks
            ]
        )

    routed = materialize(
        queries.withColumn("shelf", select_shards("vector", "cells", "to_beat"))
    )
    return routed.withColumn("shelf", F.explode("shelf"))


def _compute_probe_mask(
    cells: CellIndex,
    cell_ids: np.ndarray,
    queries: np.ndarray,
    initial_cells: pa.Array,
    thresholds: pa.Array,
    further: bool,
) -> np.ndarray:
    """Return a mask of the ``cell_ids`` that each query probes.

    Selects its initial cells or, if ``further``, the other cells whose bound reaches its threshold.
    """
    positions = (
        pc.index_in(initial_cells.flatten(), pa.array(cell_ids, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    is_initial = np.zeros((len(queries), len(cell_ids)), bool)
    is_initial[
        initial_cells.value_parent_indices().to_numpy()[positions >= 0],
        positions[positions >= 0],
    ] = True
    if not further:
        return is_initial
    min_scores = thresholds.fill_null(-np.inf).to_numpy()[:, None]
    return ~is_initial & (cells.only(cell_ids).bounds(queries) >= min_scores)


def _build_tiles(
    probes: DataFrame,
    clustered_items: DataFrame,
    exclusions: DataFrame,
    cells: CellIndex,
) -> tuple[DataFrame, DataFrame]:
    """Return each tile's queries and items. Query rows with a non-null ``item`` are exclusions."""
    cores = probes.sparkSession.sparkContext.defaultParallelism
    cores_per_shard = math.ceil(cores / (cells.shelves()[-1] + 1))
    query_tile_counts = _compute_tile_counts(
        probes.select("shelf").union(exclusions.select("shelf")),
        "query",
        cores_per_shard,
    )
    tile_counts = F.broadcast(
        materialize(
            _compute_tile_counts(clustered_items, "item").join(
                query_tile_counts, "shelf"
            )
        )
    )
    queries = _replicate_across_tiles(
        probes.join(tile_counts, "shelf"), "item"
    ).unionByName(
        _assign_tile(exclusions.join(tile_counts, "shelf"), "item"),
        allowMissingColumns=True,
    )
    items = _assign_tile(clustered_items.join(tile_counts, "shelf"), "item")
    return _assign_tile(queries, "query"), _replicate_across_tiles(items, "query")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(float)


def _iter_matrix_batches(
    vectors: pa.Array, size: int = _ROW_BATCH_SIZE
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(vectors), size):
        batch_slice = slice(start, start + size)
        yield batch_slice, _to_matrix(vectors[batch_slice])


def _compute_angles(dot_products: np.ndarray, norm_products: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(dot_products / np.maximum(norm_products, 1e-300), -1, 1))


def _mask_to_indices(mask: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.nonzero(mask)[1].astype(np.int32)
    )


def _compute_tile_counts(rows: DataFrame, side: str, cores: int = 1) -> DataFrame:
    """Compute tiles per shard: one per core given enough rows, or more to respect ``TILE_ROWS``."""
    parallelism = F.least(F.lit(cores), F.ceil(F.count("*") / (2 * _QUERY_BATCH_SIZE)))
    num_tiles = F.greatest(parallelism, F.ceil(F.count("*") / TILE_ROWS))
    return rows.groupBy("shelf").agg(num_tiles.alias(f"{side}_tiles"))


def _assign_tile(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumn(
        f"{side}_tile", F.pmod(F.xxhash64(side), F.col(f"{side}_tiles"))
    )


def _replicate_across_tiles(rows: DataFrame, side: str) -> DataFrame:
    tile_ids = F.sequence(F.lit(0), F.col(f"{side}_tiles") - 1)
    return rows.withColumn(f"{side}_tile", F.explode(tile_ids))


def _score_tiles(
    queries: DataFrame,
    items: DataFrame,
    cells: CellIndex,
    further: bool,
    k: int,
    result_schema: StructType,
) -> DataFrame:
    def score_tile(rows: pa.Table, tile_items: pa.Table) -> pa.Table:
        tile_queries = rows.filter(rows["item"].is_null())
        exclusions = rows.filter(rows["item"].is_valid())
        scores = np.full((len(tile_queries), k), -np.inf)
        top_indices = np.zeros((len(tile_queries), k), np.int64)
        if len(tile_queries) and len(tile_items):
            tile_items = tile_items.sort_by("item")
            vectors, (cell_ids, blocks) = _to_matrix(tile_items["vector"]), _blocks(
                tile_items["cell"]
            )
            excluded_query_idx = (
                pc.index_in(exclusions["query"], tile_queries["query"])
                .fill_null(-1)
                .to_numpy()
            )
            excluded_item_idx = pc.index_in(
                exclusions["item"], tile_items["item"]
            ).to_numpy()
            initial_cells = tile_queries["cells"].combine_chunks()
            thresholds = tile_queries["to_beat"].combine_chunks()
            for batch_slice, batch in _iter_matrix_batches(
                tile_queries["vector"], _QUERY_BATCH_SIZE
            ):
                probe_mask = _compute_probe_mask(
                    cells,
                    cell_ids,
                    batch,
                    initial_cells[batch_slice],
                    thresholds[batch_slice],
                    further,
                )
                block_pairs = (
                    (np.flatnonzero(probe_mask[:, cell_idx]), block)
                    for cell_idx, block in blocks
                )
                in_batch = (excluded_query_idx >= batch_slice.start) & (
                    excluded_query_idx < batch_slice.stop
                )
                batch_exclusions = (
                    excluded_query_idx[in_batch] - batch_slice.start,
                    excluded_item_idx[in_batch],
                )
                min_scores = thresholds[batch_slice].fill_null(-np.inf).to_numpy()
                scores[batch_slice], top_indices[batch_slice] = _select_top_k(
                    batch, vectors, block_pairs, batch_exclusions, min_scores, k
                )
        is_valid = np.isfinite(scores)
        id_columns = [
            tile_queries["query"].take(np.nonzero(is_valid)[0]),
            tile_items["item"].take(top_indices[is_valid]),
        ]
        return pa.table(
            [*id_columns, scores[is_valid]], names=["query", "item", "score"]
        )

    queries_by_tile = queries.select(
        *_TILE_KEY, "query", "vector", "cells", "to_beat", "item"
    ).groupBy(*_TILE_KEY)
    items_by_tile = items.select(*_TILE_KEY, "item", "vector", "cell").groupBy(
        *_TILE_KEY
    )
    return queries_by_tile.cogroup(items_by_tile).applyInArrow(
        score_tile, result_schema
    )


def _blocks(
    item_cells: pa.ChunkedArray,
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Return the distinct cell IDs and size-limited blocks of (cell position, row indices)."""
    order = np.argsort(item_cells.to_numpy(), kind="stable")
    cell_ids, starts = np.unique(item_cells.to_numpy()[order], return_index=True)
    return cell_ids, [
        (cell_idx, order[offset : min(offset + _ROW_BATCH_SIZE, stop)])
        for cell_idx, (start, stop) in enumerate(pairwise([*starts, len(order)]))
        for offset in range(start, stop, _ROW_BATCH_SIZE)
    ]


def _select_top_k(
    queries: np.ndarray,
    items: np.ndarray,
    block_pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    exclusions: tuple[np.ndarray, np.ndarray],
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores at or above its minimum score, and their item indices.

    Ties go to the lower item index. Each block pair holds sorted query indices and sorted item
    indices, and is scored with one matrix multiplication.
    """
    top_scores = np.full((len(queries), k), -np.inf)
    top_indices = np.zeros((len(queries), k), np.int64)
    for rows, columns in block_pairs:
        if not len(rows):
            continue
        scores = queries[rows] @ items[columns].T
        in_block = np.isin(exclusions[0], rows, kind="table")
        in_block[in_block] = np.isin(exclusions[1][in_block], columns, kind="table")
        scores[
            rows.searchsorted(exclusions[0][in_block]),
            columns.searchsorted(exclusions[1][in_block]),
        ] = -np.inf
        can_improve = scores.max(axis=1) >= np.maximum(
            min_scores[rows], top_scores[rows, -1]
        )
        rows, scores, block_k = (
            rows[can_improve],
            scores[can_improve],
            min(k, len(columns)),
        )
        positions = np.argpartition(scores, -block_k, axis=1)[:, -block_k:]
        has_ties = (scores >= np.take_along_axis(scores, positions[:, :1], axis=1)).sum(
            axis=1
        ) > block_k
        positions[has_ties] = np.argsort(-scores[has_ties], axis=1, kind="stable")[
            :, :block_k
        ]
        scores = np.hstack(
            [top_scores[rows], np.take_along_axis(scores, positions, axis=1)]
        )
        candidates = np.hstack([top_indices[rows], columns[positions]])
        order = np.lexsort((candidates, -scores))[:, :k]
        top_scores[rows], top_indices[rows] = (
            np.take_along_axis(values, order, 1) for values in (scores, candidates)
        )
    return np.where(top_scores >= min_scores[:, None], top_scores, -np.inf), top_indices
