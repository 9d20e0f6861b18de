"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

The local moving phase assigns nodes to the neighbouring community with the highest modularity gain
until convergence. The aggregation phase then collapses each community into one node of a much
smaller graph. Both repeat until no merge improves modularity. Modularity penalizes community size,
so unlike in plain label propagation, a few hubs cannot absorb the whole graph.

The algorithm runs many iterations, so each minimizes shuffle volume: nodes have integer IDs, and
edges are shuffled as adjacency lists to look up the neighbour's community, then once as narrow rows
by source node.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.sequences import rank_distinct_values
from playmart.storage.scratch import IterationCheckpointer, materialize

# Two singletons that join each other just swap communities, so the higher ID moves less often.
_DOWNWARD_MOVE_FRACTION = 0.3

_EPSILON = 1e-14

# Nodes with more edges than this are hubs. A hub's edges are never collected in one list or task.
HUB_ARCS = 100_000


@dataclass(frozen=True)
class _AdjacencyLists:
    """Arrays of ``nodes`` and ``weights`` by ``neighbour``, with hub nodes stored separately."""

    of_ordinary: DataFrame
    of_hubs: DataFrame | None


@dataclass(frozen=True)
class _CommunityState:
    """Each node's current and ``best`` community, plus the modularity and total potential gain."""

    nodes: DataFrame
    modularity: float
    open_gain: float
    keenest: object


def communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.002
) -> DataFrame:
    """Assign each ``node`` with an edge to a ``community``, labelled by its smallest node.

    Args:
        edges: Undirected edges as rows of two nodes and a positive weight.
        resolution: Values above 1 produce more, smaller communities.
        tolerance: Convergence threshold. Local moving stops when an iteration's modularity gain is
            below it, and aggregation stops when the total gain of all possible merges is.
    """
    graph, node_names = _index_graph(edges.toDF("node", "neighbour", "weight"))
    total_weight = graph.agg(F.sum("weight")).first()[0]
    members = node_names.select("node", F.col("node").alias("community"))
    while total_weight:
        labels = _run_local_moving(
            graph, node_names, total_weight, resolution, tolerance
        )
        if labels is None:
            break
        graph = materialize(
            _sum_edge_weights(
                _relabel(_relabel(graph, "node", labels), "neighbour", labels)
            )
        )
        members = _relabel(members, "community", labels)
    members = materialize(members.join(node_names, "node"))
    min_names = members.groupBy("community").agg(F.min("name"))
    return _relabel(members, "community", min_names).selectExpr(
        "name AS node", "community"
    )


def _index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return bidirectional edges with integer node IDs, and the ``node`` to ``name`` mapping."""
    endpoints = F.array("node", "neighbour")
    edges = materialize(
        edges.select(
            endpoints[0].alias("node"), endpoints[1].alias("neighbour"), "weight"
        )
    )
    node_ids = rank_distinct_values(
        edges.select(F.explode(endpoints).alias("name")), "name"
    )
    edges = _relabel(
        _relabel(edges, "node", node_ids, "left"), "neighbour", node_ids, "left"
    )
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    directed_edges = edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge)), "weight"
    )
    return materialize(_sum_edge_weights(directed_edges)), node_ids.withColumnRenamed(
        "number", "node"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace the values of ``column`` using a two-column mapping."""
    mapped = lookup_join(df, labels.toDF(column, "_label"), column, how)
    return mapped.drop(column).withColumnRenamed("_label", column)


def _build_adjacency_lists(graph: DataFrame, nodes: DataFrame) -> _AdjacencyLists:
    """Build adjacency lists, splitting each node's edges into ``nodes.parts`` buckets."""
    # A zero-weight self-loop makes a node's current community one of its candidates.
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.lit(0.0).alias("weight")
    )
    edges = graph.filter("node != neighbour").union(self_loops)
    hubs = nodes.filter("parts > 1").select("node", "parts")
    is_hub, bucket = F.lit(False), F.lit(0)
    if has_hubs := not hubs.isEmpty():
        edges = lookup_join(
            lookup_join(edges, hubs, "node"),
            hubs.toDF("neighbour", "lists"),
            "neighbour",
        )
        is_hub = F.isnotnull("parts")
        bucket = F.pmod(F.xxhash64("node"), "lists")
    adjacency = materialize(
        edges.groupBy("neighbour", is_hub.alias("of_hubs"), bucket.alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("node", "weight"))).alias("arcs"))
        .selectExpr(
            "neighbour", "of_hubs", "arcs.node AS nodes", "arcs.weight AS weights"
        )
    )
    return _AdjacencyLists(
        adjacency.filter("NOT of_hubs"),
        adjacency.filter("of_hubs") if has_hubs else None,
    )


def _run_local_moving(
    graph: DataFrame,
    node_names: DataFrame,
    total_weight: float,
    resolution: float,
    tolerance: float,
) -> DataFrame | None:
    """Run the local moving phase from singletons and return each node's final ``community``.

    Returns None if the initial potential gain is below ``tolerance``. When concurrent moves
    conflict, the iteration is rolled back and retried with fewer moves. The highest-gain node
    always moves, and that move alone is a guaranteed gain, so modularity rises until convergence.
    """
    degrees = graph.groupBy("node").agg(
        F.sum("weight").alias("degree"), F.ceil(F.count("*") / HUB_ARCS).alias("parts")
    )
    nodes = materialize(degrees.join(node_names, "node"))
    adjacency = _build_adjacency_lists(graph, nodes)
    checkpointer = IterationCheckpointer(graph.sparkSession, kept=2)

    def evaluate(assignments: DataFrame) -> _CommunityState:
        metrics = Observation()
        moves = _find_best_moves(
            adjacency, assignments, resolution / total_weight
        ).observe(
            metrics,
            (F.sum("worth") / total_weight).alias("modularity"),
            (2 * F.sum("gain") / total_weight).alias("open_gain"),
            F.max(F.struct("gain", "node"))["node"].alias("keenest"),
        )
        return _CommunityState(checkpointer.materialize(moves), **metrics.get)

    state = evaluate(nodes.selectExpr("node", "name", "degree", "node AS community"))
    if state.open_gain < tolerance:
        return None
    move_fraction = 1.0
    for iteration in count():
        move_prob = (
            F.when(
                F.col("is_down"), _DOWNWARD_MOVE_FRACTION * min(iteration, 1)
            ).otherwise(1.0)
            * move_fraction
        )
        is_sampled = F.pmod(
            F.xxhash64("name", F.lit(iteration)), F.lit(1 << 30)
        ) + 1 <= move_prob * (1 << 30)
        new_community = F.when(
            is_sampled | (F.col("node") == F.lit(state.keenest)), F.col("best")
        )
        next_state = evaluate(
            state.nodes.withColumn("community", F.coalesce(new_community, "community"))
        )
        modularity_gain = next_state.modularity - state.modularity
        if modularity_gain <= _EPSILON:
            checkpointer.undo()
            move_fraction /= 2
        elif min(modularity_gain, next_state.open_gain) < tolerance:
            return next_state.nodes.select("node", "community")
        else:
            state = next_state
            move_fraction = min(2 * move_fraction, 1.0)


def _sum_community_weights(
    adjacency: _AdjacencyLists, assignments: DataFrame
) -> DataFrame:
    """Sum edge ``weight`` by node and adjacent ``community``; ``is_home`` flags the current one."""
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbour_communities = lookup_join(
        assignments.selectExpr("node AS neighbour", "community"), volumes, "community"
    )
    nodes = assignments.selectExpr("node", "name", "degree", "community AS own")

    def explode_community_edges(adjacency_df: DataFrame) -> DataFrame:
        return lookup_join(
            adjacency_df, neighbour_communities, "neighbour", "inner"
        ).select(
            F.inline(F.arrays_zip("nodes", "weights")).alias("node", "weight"),
            "community",
            "volume",
        )

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy("node", "community", "volume").agg(
            F.sum("weight").alias("weight")
        )

    candidates = sum_weights(
        explode_community_edges(adjacency.of_ordinary).repartition("node")
    ).join(nodes, "node")
    if adjacency.of_hubs is not None:
        candidates = candidates.unionByName(
            lookup_join(
                sum_weights(explode_community_edges(adjacency.of_hubs)), nodes, "node"
            )
        )
    return candidates.withColumn("is_home", F.col("community") == F.col("own"))


def _find_best_moves(
    adjacency: _AdjacencyLists, assignments: DataFrame, size_penalty: float
) -> DataFrame:
    """Return each node's current score (``worth``), ``best`` community and ``gain`` from moving."""
    other_volume = F.col("volume") - F.when(
        F.col("is_home"), F.col("degree")
    ).otherwise(0)
    score = (F.col("weight") - size_penalty * F.col("degree") * other_volume).alias(
        "worth"
    )
    candidate = F.struct(score, "is_home", "community", "volume")
    return (
        _sum_community_weights(adjacency, assignments)
        .groupBy("node", "name", "degree")
        .agg(
            F.max(candidate).alias("top"),
            F.max(F.when(F.col("is_home"), candidate)).alias("home"),
        )
        .selectExpr(
            "node",
            "name",
            "degree",
            "home.community",
            "home.worth",
            "top.community AS best",
            "top.worth - home.worth AS gain",
            "home.volume = degree AND (top.volume, top.community) < (degree, node) AS is_down",
        )
    )
