"""Matrix factorization for sparse implicit feedback."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_running_total
from playmart.session import task_count
from playmart.storage.scratch import enable_checkpoints, materialize

_SIDES = ("query", "item")

# ALS solves each vector in a single task, so ids with more entries than this are sharded.
SHARD_ENTRIES = 200_000

# Each ALS step shuffles a vector to every block holding one of its entries, so each block costs
# nearly a full copy of the model. Use a few for parallelism and add more only as memory requires.
_TARGET_MIN_BLOCKS = 5
_ENTRIES_PER_BLOCK = 25_000_000


def factorize(
    entries: DataFrame,
    *,
    rank: int = 16,
    iterations: int = 8,
    confidence: float = 5.0,
    regularization: float = 0.3,
) -> tuple[DataFrame, DataFrame]:
    """Learn a latent ``vector`` per query and item, with high dot products for high-weight pairs.

    ``entries`` has one positive ``weight`` per (``query``, ``item``) pair and is scanned several
    times. Training uses alternating least squares (Hu, Koren and Volinsky, 2008), with both factor
    matrices kept distributed. Hot ids are salted across several shards for training, and their
    final vectors are solved afterwards from sums over all their entries.
    """
    spark = entries.sparkSession
    num_entries = entries.count()
    if not num_entries:
        null_vector = F.lit(None).cast("array<float>").alias("vector")
        return entries.select("query", null_vector), entries.select("item", null_vector)

    id_indexes = _index_ids(entries)
    indexed = entries
    for side in _SIDES:
        shard = F.pmod(F.xxhash64(*_SIDES), F.col("shards"))
        indexed = lookup_join(
            indexed, id_indexes[side].withColumnRenamed("id", side), side, "inner"
        )
        indexed = indexed.withColumn(
            f"{side}_no", (F.col("number") - shard).cast("int")
        )
        indexed = indexed.withColumn(
            f"hot_{side}", F.when(F.col("shards") > 1, F.col(side))
        )
        indexed = indexed.drop("number", "shards")
    indexed = materialize(indexed.drop(*_SIDES))
    num_blocks = _choose_block_count(spark, num_entries)
    enable_checkpoints(spark)
    model = ALS(
        userCol="query_no",
        itemCol="item_no",
        ratingCol="weight",
        implicitPrefs=True,
        rank=rank,
        maxIter=iterations,
        alpha=confidence,
        regParam=regularization,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=4,
        seed=1,
    ).fit(indexed)

    factors = {"query": model.userFactors, "item": model.itemFactors}

    def build_vectors(side: str, other_side: str) -> DataFrame:
        unsharded_ids = (
            id_indexes[side]
            .filter("shards = 1")
            .select("id", "number")
            .toDF(side, "id")
        )
        vectors = (
            factors[side]
            .join(unsharded_ids, "id")
            .select(side, F.col("features").alias("vector"))
        )
        hot_entries = indexed.select(f"hot_{side}", f"{other_side}_no", "weight").toDF(
            side, "id", "weight"
        )
        if num_entries > SHARD_ENTRIES and not hot_entries.dropna().isEmpty():
            hot_vectors = _solve_factors(
                hot_entries.dropna(),
                factors[other_side],
                rank,
                confidence,
                regularization,
            )
            vectors = vectors.union(hot_vectors)
        return materialize(vectors)

    return build_vectors("query", "item"), build_vectors("item", "query")


def _choose_block_count(spark: SparkSession, entries: int) -> int:
    num_tasks = task_count(
        spark, entries, fewest_per_task=50_000, most_per_task=_ENTRIES_PER_BLOCK
    )
    return min(num_tasks, max(_TARGET_MIN_BLOCKS, entries // _ENTRIES_PER_BLOCK))


def _index_ids(entries: DataFrame) -> dict[str, DataFrame]:
    """For each side, assign every id ``shards`` consecutive indices ending at ``number``."""
    ids = entries.select(F.posexplode(F.array(*_SIDES)).alias("side", "id"))
    ids = ids.groupBy("side", "id").agg(
        F.ceil(F.count("*") / SHARD_ENTRIES).alias("shards")
    )
    running_totals = with_running_total(ids, ["side"], ["id"], F.col("shards"))
    id_index = materialize(
        running_totals.select(*ids.columns, F.col("running_total").alias("number"))
    )
    return {
        name: id_index.filter(F.col("side") == i).drop("side")
        for i, name in enumerate(_SIDES)
    }


def _solve_factors(
    entries: DataFrame,
    fixed_factors: DataFrame,
    rank: int,
    confidence: float,
    regularization: float,
) -> DataFrame:
    """Run one ALS step for the keys in ``entries``, joining the other side's factors on ``id``.

    Each row of the normal equations is aggregated map-side before the shuffle, regardless of how
    many entries a key has.
    """
    key_col = entries.columns[0]
    exploded_factors = F.posexplode("features").alias("line", "factor")

    def sum_products(scale: Column) -> Column:
        terms = (scale * F.col("factor") * F.col("features")[i] for i in range(rank))
        return F.array(*map(F.sum, terms))

    gram_rows = (
        fixed_factors.select("features", exploded_factors)
        .groupBy("line")
        .agg(sum_products(F.lit(1.0)))
    )
    gram = np.array([row for _, row in sorted(gram_rows.collect())])

    @F.arrow_udf("array<float>")
    def solve(equations: pa.Array, counts: pa.Array) -> pa.Array:
        system = equations.flatten().to_numpy().reshape(-1, rank, rank + 1)
        l2_penalty = regularization * counts.to_numpy()[:, None, None] * np.eye(rank)
        solution = np.linalg.solve(
            gram + system[..., :rank] + l2_penalty, system[..., rank:]
        )
        return pa.array(
            list(solution[..., 0].astype(np.float32)), pa.list_(pa.float32())
        )

    scaled_weight = confidence * F.col("weight")
    equation = F.array_append(
        sum_products(scaled_weight), F.sum((1 + scaled_weight) * F.col("factor"))
    )
    sorted_equations = F.flatten(
        F.sort_array(F.collect_list(F.struct("line", "equation")))["equation"]
    )
    return (
        lookup_join(entries, fixed_factors, "id", "inner")
        .select("*", exploded_factors)
        .groupBy(key_col, "line")
        .agg(equation.alias("equation"), F.count("*").alias("entries"))
        .groupBy(key_col, "entries")
        .agg(sorted_equations.alias("equations"))
        .select(key_col, solve("equations", "entries").alias("vector"))
    )
