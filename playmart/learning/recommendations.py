"""Song recommendations for users, and song-to-song similarity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.discovery.transitions import successions
from playmart.functions.listening import is_known_user
from playmart.learning.factorization import factorize
from playmart.operators.joins import lookup_join
from playmart.operators.neighbours import find_top_k_items
from playmart.operators.sequences import rank_distinct_values
from playmart.storage.scratch import materialize


def recommend_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` unplayed songs for each known user."""
    interactions = materialize(
        plays.filter(is_known_user())
        .groupBy(F.col("user_id").alias("query"), F.col("song_id").alias("item"))
        .agg(F.log1p(F.count("*")).alias("weight"))
    )
    user_factors, song_factors = factorize(interactions)
    top_k = find_top_k_items(
        user_factors, song_factors, interactions.select("query", "item"), k
    )
    return top_k.select(
        F.col("query").alias("user_id"), "rank", F.col("item").alias("song_id"), "score"
    )


def backtest_recommendations(
    plays: DataFrame, cutoff: datetime, k: int = 10
) -> DataFrame:
    """Recommend songs from the plays before ``cutoff``, and flag those ``played_later``."""
    is_before_cutoff = F.col("start_time") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    recommended = recommend_songs(plays.filter(is_before_cutoff), k)
    test_plays = plays.filter(~is_before_cutoff).select(
        "user_id", "song_id", F.lit(True).alias("hit")
    )
    joined = lookup_join(recommended, test_plays.distinct(), ["user_id", "song_id"])
    return joined.select(*recommended.columns, F.isnotnull("hit").alias("played_later"))


def song_vectors(
    plays: DataFrame, context_window: int = 4, rank: int = 24
) -> DataFrame:
    """Compute a unit-length embedding ``vector`` for each song that shares a session with another.

    Songs co-occur if they are at most ``context_window`` plays apart, with closer pairs weighted
    higher. The co-occurrence matrix is factorized, and each song's target and context vectors are
    summed.
    """
    song_index = rank_distinct_values(plays, "song_id")
    transitions = successions(
        lookup_join(plays, song_index, "song_id"), "number", context_window
    )
    pair_keys = F.least("source", "target").alias("low"), F.greatest(
        "source", "target"
    ).alias("high")
    weight = F.log1p(
        F.sum(context_window + 1 - F.col("distance")) / context_window
    ).alias("weight")
    symmetric_pairs = F.array(
        F.struct(F.col("low").alias("query"), F.col("high").alias("item")),
        F.struct(F.col("high").alias("query"), F.col("low").alias("item")),
    )
    cooccurrences = materialize(transitions.groupBy(*pair_keys).agg(weight)).select(
        F.inline(symmetric_pairs), "weight"
    )
    song_factors, context_factors = factorize(cooccurrences, rank=rank, confidence=20.0)
    factors = song_factors.toDF("number", "own").join(
        context_factors.toDF("number", "context"), "number"
    )
    summed = factors.join(song_index, "number").select(
        "song_id", F.zip_with("own", "context", lambda a, b: a + b).alias("sum")
    )
    return summed.withColumn("length", _l2_norm("sum")).select(
        "song_id",
        F.transform("sum", lambda x: (x / F.col("length")).cast("float")).alias(
            "vector"
        ),
    )


def similar_songs(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return each song's ``k`` nearest other songs by cosine similarity of their unit vectors."""
    self_pairs = vectors.select(
        F.col("song_id").alias("query"), F.col("song_id").alias("item")
    )
    top_k = find_top_k_items(
        vectors.toDF("query", "vector"), vectors.toDF("item", "vector"), self_pairs, k
    )
    return top_k.select(
        F.col("query").alias("song_id"),
        "rank",
        F.col("item").alias("similar_song_id"),
        F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0)).alias("similarity"),
    )


def _l2_norm(vector_col: str) -> Column:
    """Return the L2 norm, with a small epsilon to avoid division by zero."""
    return F.sqrt(
        F.aggregate(vector_col, F.lit(1e-60), lambda acc, x: acc + F.pow(x, 2))
    )
