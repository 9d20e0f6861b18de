"""Rankings of the most active listeners and the most played songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import week_start
from playmart.functions.listening import listeners, count_plays
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k_per_group, global_top_k
from playmart.operators.sequences import with_running_total
from playmart.storage.scratch import materialize


def top_listeners(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return the top (user, level) pairs by plays. A user who changed level can appear twice."""
    counts = count_plays(plays, "user_id", "level")
    return counts.orderBy(F.desc("plays"), "user_id", "level").limit(k)


def top_songs(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` most played songs with title, artist and distinct listener count.

    Songs are ranked by play count first, so distinct listeners are counted for only ``k`` songs.
    If a song has multiple titles, artists or artist names, the minimum is used.
    """
    top_k = global_top_k(count_plays(plays, "song_id"), "plays", "song_id", k)
    song_stats = (
        plays.join(F.broadcast(top_k), "song_id")
        .select("song_id", "rank", "plays", "artist_id", "user_id")
        .distinct()
        .groupBy("song_id", "rank", "plays")
        .agg(F.min("artist_id").alias("artist_id"), listeners().alias("listeners"))
    )
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return lookup_join(
        lookup_join(song_stats, titles, "song_id"), names, "artist_id"
    ).select(
        "song_id", "rank", "title", "artist_id", "artist_name", "plays", "listeners"
    )


def weekly_artist_chart(plays: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's ``k`` most played artists with their previous week's rank and plays.

    The previous rank may be outside the top ``k``, so all artists are ranked, with each week's
    ranking distributed across multiple tasks.
    """
    counts = count_plays(
        plays, week_start("start_time").alias("week_start"), "artist_id"
    )
    ranked = with_running_total(
        counts, ["week_start"], [F.desc("plays"), "artist_id"], F.lit(1)
    )
    ranks = ranked.select(
        "week_start",
        "artist_id",
        F.col("running_total").cast("int").alias("rank"),
        "plays",
    )
    prev_week = ranks.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist_id",
        F.col("rank").alias("previous_rank"),
        F.col("plays").alias("previous_plays"),
    )
    return lookup_join(
        ranks.filter(F.col("rank") <= k), prev_week, ["week_start", "artist_id"]
    )


def top_songs_by_location(plays: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` songs per listener location with their local and overall play share."""
    counts = materialize(count_plays(plays, "location", "song_id"))
    # Wrap the location in a struct to make the join key null-safe.
    counts = counts.withColumn("place", F.struct("location"))
    location_totals = counts.groupBy("place").agg(F.sum("plays").alias("place_plays"))
    song_totals = counts.groupBy("song_id").agg(F.sum("plays").alias("song_plays"))
    top_k = top_k_per_group(counts, ["location"], [F.desc("plays"), "song_id"], k)
    return lookup_join(
        lookup_join(top_k, location_totals, "place"), song_totals, "song_id"
    ).select(
        "location",
        "song_id",
        "rank",
        "plays",
        (F.col("plays") / F.col("place_plays")).alias("local_share"),
        (F.col("song_plays") / counts.agg(F.sum("plays")).scalar()).alias(
            "overall_share"
        ),
    )
