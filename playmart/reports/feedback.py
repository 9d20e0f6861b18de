"""Likes and dislikes, attributed to the song that was playing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.instants import HOUR_MS
from playmart.functions.listening import SESSION_KEY, filter_user_sessions
from playmart.operators.fingerprints import deduplicate_by_fingerprint

_PAGES = {"plays": "Play", "likes": "Like", "dislikes": "Dislike"}


def song_feedback(events: DataFrame) -> DataFrame:
    """Count plays, likes and dislikes per played song, with the share of likes as ``approval``.

    Votes do not identify a song, so each is attributed to the preceding play in its session.
    Duplicate events count once. Sessions are partitioned by hour for sorting. Each hour contributes
    at most two aggregated rows to the session-wide window: one for its last play and one for the
    votes that precede all of its plays.
    """
    plays_and_votes = filter_user_sessions(events).filter(
        F.isnotnull("ts") & F.col("page").isin(*_PAGES.values())
    )
    columns = [*SESSION_KEY, "ts", "page", "item_in_session", "artist_name", "song"]
    is_play = F.col("page") == "Play"
    play = F.when(is_play, F.struct("ts", "item_in_session", "artist_name", "song"))
    distinct_events = deduplicate_by_fingerprint(plays_and_votes, columns).withColumn(
        "hour", F.expr(f"ts DIV {HOUR_MS}")
    )

    hour_window = Window.partitionBy(*SESSION_KEY, "hour").orderBy("ts", play)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    attributed_counts = (
        distinct_events.withColumn(
            "play",
            F.last(play, ignorenulls=True).over(
                hour_window.rowsBetween(*running_frame)
            ),
        )
        .groupBy(*SESSION_KEY, "hour", "play")
        .agg(
            *(
                F.count_if(F.col("page") == page).alias(name)
                for name, page in _PAGES.items()
            )
        )
        .withColumn(
            "last_play", F.max("play").over(Window.partitionBy(*SESSION_KEY, "hour"))
        )
    )
    has_later_play_in_hour = F.coalesce(
        F.col("play") < F.col("last_play"), F.lit(False)
    )
    session_window = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy("hour", "play")
        .rowsBetween(*running_frame)
    )
    boundary_counts = attributed_counts.filter(~has_later_play_in_hour).withColumn(
        "play", F.last("play", True).over(session_window)
    )
    return (
        attributed_counts.filter(has_later_play_in_hour)
        .unionByName(boundary_counts)
        .groupBy("play.artist_name", "play.song")
        .agg(*(F.sum(name).alias(name) for name in _PAGES))
        .dropna()
        .withColumn(
            "approval", F.try_divide("likes", F.col("likes") + F.col("dislikes"))
        )
    )
