"""Artist co-occurrence, artist communities and listener similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import (
    SESSION_KEY,
    filter_user_sessions,
    is_known_user,
    count_plays,
)
from playmart.operators.communities import communities
from playmart.operators.joins import lookup_join
from playmart.operators.pairs import find_frequent_pairs
from playmart.operators.set_similarity import find_similar_sets
from playmart.storage.scratch import materialize


def find_artist_pairs(plays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return artist pairs that co-occur in at least ``min_sessions`` sessions.

    ``lift`` is the ratio of observed co-occurrences to those expected for independent artists.
    """
    session_artists = materialize(
        filter_user_sessions(plays)
        .select(*SESSION_KEY, "artist_id")
        .distinct()
        .select(
            F.concat_ws(":", *SESSION_KEY).alias("group"),
            F.col("artist_id").alias("member"),
        )
    )
    total_sessions = session_artists.agg(F.count_distinct("group")).scalar()
    frequent_artists = (
        session_artists.groupBy("member").count().filter(F.col("count") >= min_sessions)
    )
    pairs = find_frequent_pairs(
        lookup_join(session_artists, frequent_artists, "member", "left_semi"),
        min_sessions,
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, frequent_artists.toDF(side, f"sessions_{side}"), side
        )
    return pairs.select(
        F.col("a").alias("artist_a"),
        F.col("b").alias("artist_b"),
        F.col("groups").alias("sessions_both"),
        "sessions_a",
        "sessions_b",
        (
            F.col("groups") / F.col("sessions_a") * total_sessions / F.col("sessions_b")
        ).alias("lift"),
    )


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Assign each played artist to one community based on shared sessions.

    Uses a bipartite graph with an edge between each session and every artist played in it. This
    retains all memberships while keeping the graph linear in the number of plays, regardless of
    session length. A community is identified by its smallest artist id. An artist with no session
    forms a singleton community.
    """
    artist_node = F.concat(F.lit("artist:"), "artist_id")
    session_node = F.concat_ws(":", F.lit("session"), *SESSION_KEY)
    assignments = communities(
        filter_user_sessions(plays)
        .select(artist_node, session_node, F.lit(1))
        .distinct()
    )
    # Artist nodes sort before session nodes, so any community with an artist has an artist label.
    community_id = F.substr("community", F.lit(len("artist:") + 1))
    artists = materialize(
        lookup_join(
            count_plays(plays, "artist_id").withColumn("node", artist_node),
            assignments,
            "node",
        ).select(
            "artist_id",
            "plays",
            F.coalesce(community_id, "artist_id").alias("community_id"),
        )
    )
    community_stats = artists.groupBy("community_id").agg(
        F.count("*").alias("community_size"),
        F.min(F.struct(-F.col("plays"), "artist_id"))["artist_id"].alias(
            "leading_artist_id"
        ),
    )
    return lookup_join(artists, community_stats, "community_id").select(
        "artist_id", "community_id", "community_size", "leading_artist_id", "plays"
    )


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find pairs of known users whose song sets meet the Jaccard similarity ``threshold``."""
    user_songs = (
        plays.filter(is_known_user())
        .select("user_id", "song_id")
        .toDF("set", "element")
    )
    pairs = find_similar_sets(user_songs, threshold, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")
