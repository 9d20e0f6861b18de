"""Listener segmentation by time-of-day listening patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import is_known_user
from playmart.session import run_concurrently
from playmart.storage.scratch import materialize

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def compute_day_part_shares(plays: DataFrame) -> DataFrame:
    """Compute the share of each known user's plays that falls into each day part."""
    day_part_index = F.floor(F.hour("start_time") / 6)
    shares = [
        F.avg((day_part_index == i).cast("int")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    ]
    return plays.filter(is_known_user()).groupBy("user_id").agg(*shares)


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each known user's day-part shares and ``segment`` from the lowest-cost k-means run.

    Users with identical shares are collapsed into one weighted training point.
    """
    shares = materialize(compute_day_part_shares(plays))
    distinct_shares = materialize(
        shares.groupBy(*DAY_PARTS).agg(F.count("*").alias("users"))
    )
    k = min(num_segments, distinct_shares.count())
    if k < 2:
        return shares.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(DAY_PARTS), outputCol="features")
    points = assembler.transform(distinct_shares)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            maxIter=60,
            weightCol="users",
            predictionCol="segment",
        ).fit(points)

    models = run_concurrently(plays.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(shares)).drop("features")
