"""Weighted PageRank, iterated until every score has converged.

With uniform teleportation, the scores are proportional to the solution of
``x = 1 + damping * P' x``, where dangling nodes contribute nothing. Each iteration is therefore one
join and one sum with no global aggregate, so several iterations can run as a single job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.session import task_count
from playmart.storage.scratch import IterationCheckpointer, materialize

LINKS_PER_PART = 20_000

_STEPS_PER_JOB = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, normalized to sum to 1.

    Args:
        nodes: Distinct values in a ``node`` column, including both endpoints of every edge.
        edges: Rows of ``source``, ``target`` and a positive ``weight``.
        tolerance: Approximate relative error allowed in each score.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError("damping must be in [0, 1) and tolerance at least 1e-12")
    links = materialize(_build_links(nodes, edges, damping))
    link_count, max_parts = links.agg(F.count("*"), F.max("parts")).first()
    join_keys = ["node", "part"] if (max_parts or 1) > 1 else ["node"]
    session = _create_non_adaptive_session(nodes.sparkSession, link_count)
    links = materialize(links, into=session).repartition(*join_keys).persist()
    try:
        scores = _iterate_until_converged(links, join_keys, damping, tolerance)
    finally:
        links.unpersist()
    normalized = scores.select(
        "node", (F.col("x") / scores.agg(F.sum("x")).scalar()).alias("score")
    )
    return materialize(normalized, into=nodes.sparkSession)


def _iterate_until_converged(
    links: DataFrame, join_keys: list[str], damping: float, tolerance: float
) -> DataFrame:
    # Each job shrinks the error by about this factor or more, so the change in scores gives an
    # estimate of the remaining error.
    decay = damping**_STEPS_PER_JOB
    error_estimate = (
        F.max(F.abs(1 - F.col("earlier") / F.col("x"))) * decay / (1 - decay)
    )
    # At the fixed point, the total retained score equals the node count. Rescaling to that total
    # between jobs removes the slowest-decaying error component and halves the iteration count.
    scale_expr = F.count("*") / F.sum(F.col("kept") * F.col("x"))

    self_loops = links.filter("share IS NULL")
    scores = self_loops.select("node", "parts", "kept", F.lit(1.0).alias("x"))
    scale = scores.agg(scale_expr).first()[0] or 1.0
    checkpointer = IterationCheckpointer(links.sparkSession, kept=2)
    while True:
        scores = scores.withColumn("x", F.col("x") * scale)
        prev_scores = scores.select("node", F.col("x").alias("earlier"))
        for _ in range(_STEPS_PER_JOB):
            scores = _propagate_scores(scores, links, join_keys)
        scores = checkpointer.materialize(scores)
        joined = scores.join(prev_scores, "node").join(
            self_loops.select("node", "kept"), "node"
        )
        error, scale = joined.agg(error_estimate, scale_expr).first()
        if error is None or error <= tolerance:
            return scores


def _build_links(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    Every node also gets a self-loop with a null ``share`` so that it survives each iteration.
    Edges of high-degree nodes are salted into several ``parts`` to spread the join across tasks.
    ``kept`` is the fraction of a node's score that is not propagated.
    """
    self_loops = nodes.select("node", "node", F.lit(None))
    links = (
        edges.select("source", "target", "weight")
        .union(self_loops)
        .toDF("node", "target", "weight")
    )
    totals = links.groupBy("node").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / LINKS_PER_PART).alias("parts"),
    )
    return lookup_join(links, totals, "node").select(
        "node",
        "parts",
        F.pmod(F.xxhash64("target"), F.col("parts")).alias("part"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
        F.when(F.isnull("total"), 1.0).otherwise(1 - damping).alias("kept"),
    )


def _create_non_adaptive_session(spark: SparkSession, link_count: int) -> SparkSession:
    """Create a session that avoids reshuffling the links, leaving the caller's config unchanged.

    Every iteration has the same known size, so adaptive query execution would only add overhead.
    """
    num_partitions = task_count(
        spark, link_count, fewest_per_task=20_000, most_per_task=1_000_000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _propagate_scores(
    scores: DataFrame, links: DataFrame, join_keys: list[str]
) -> DataFrame:
    if "part" in join_keys:
        scores = scores.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
    contribs = scores.hint("shuffle_hash").join(
        links.select(*join_keys, "target", "share"), join_keys
    )
    return contribs.groupBy(F.col("target").alias("node")).agg(
        F.expr("max(parts) FILTER (WHERE share IS NULL) AS parts"),
        F.expr("1 + coalesce(sum(share * x), 0) AS x"),
    )
