"""Song-to-song transitions within listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import epoch_hour
from playmart.functions.listening import SESSION_KEY, filter_user_sessions
from playmart.operators.joins import lookup_join
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import top_k_per_group
from playmart.operators.sequences import with_next
from playmart.storage.scratch import materialize


def successions(plays: DataFrame, column: str, max_distance: int = 1) -> DataFrame:
    """Pair each play's ``column`` value (``source``) with those of the next plays (``target``).

    Plays are deduplicated and ordered within each session by time, then by ``column``.
    Self-transitions are excluded. ``distance`` ranges from 1 (the next play) to ``max_distance``.
    """
    order_cols = ["start_time", column]
    distinct_plays = (
        filter_user_sessions(plays).select(*SESSION_KEY, *order_cols).distinct()
    )
    lead_cols = [f"ahead_{distance}" for distance in range(1, max_distance + 1)]
    return (
        with_next(
            distinct_plays,
            SESSION_KEY,
            order_cols,
            epoch_hour("start_time"),
            column,
            lead_cols,
        )
        .select(
            *SESSION_KEY,
            column,
            F.posexplode(F.array(*lead_cols)).alias("skipped", "target"),
        )
        .filter(F.col("target") != F.col(column))
        .select(
            *SESSION_KEY,
            F.col(column).alias("source"),
            "target",
            (F.col("skipped") + 1).alias("distance"),
        )
    )


def count_song_transitions(plays: DataFrame) -> DataFrame:
    """Count direct transitions from song ``source`` to song ``target`` as ``weight``."""
    transitions = successions(plays, "song_id")
    return materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def rank_next_songs(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each song's ``k`` most frequent successors with their transition probabilities."""
    transitions = count_song_transitions(plays)
    totals = transitions.groupBy("source").agg(F.sum("weight").alias("total"))
    top_transitions = top_k_per_group(
        transitions, ["source"], [F.desc("weight"), "target"], k
    )
    return lookup_join(top_transitions, totals, "source").select(
        F.col("source").alias("song_id"),
        F.col("target").alias("next_song_id"),
        "rank",
        F.col("weight").alias("transitions"),
        (F.col("weight") / F.col("total")).alias("probability"),
    )


def compute_song_pagerank(plays: DataFrame) -> DataFrame:
    """Compute the PageRank of every played song on the transition graph."""
    songs = plays.select(F.col("song_id").alias("node")).distinct()
    return pagerank(songs, count_song_transitions(plays)).withColumnRenamed(
        "node", "song_id"
    )
