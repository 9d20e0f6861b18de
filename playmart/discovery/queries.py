"""Graph and similarity queries over the plays in ``source``, a database or export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import affinity, transitions
from playmart.sources.tables import Tables


def next_song_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Find the five songs that most often follow each song, for autoplay."""
    return transitions.rank_next_songs(Tables(spark, source).plays)


def song_pagerank(spark: SparkSession, source: str) -> DataFrame:
    """Rank songs by PageRank on the song transition graph."""
    return transitions.compute_song_pagerank(Tables(spark, source).plays)


def artists_heard_together(spark: SparkSession, source: str) -> DataFrame:
    """Find artist pairs that co-occur in sessions and compute their lift."""
    return affinity.find_artist_pairs(Tables(spark, source).plays)


def artist_communities(spark: SparkSession, source: str) -> DataFrame:
    """Group artists into communities by shared sessions, as a proxy for genre."""
    return affinity.detect_artist_communities(Tables(spark, source).plays)


def similar_listeners(spark: SparkSession, source: str) -> DataFrame:
    """Find listener pairs whose song sets have a Jaccard similarity of at least 0.5."""
    return affinity.find_similar_listeners(Tables(spark, source).plays)
