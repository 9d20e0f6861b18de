"""Session-level reports. A session is identified by a known user and a ``session_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import HOUR_MS, SECOND_MS, is_valid_epoch_ms, instant
from playmart.functions.listening import SESSION_KEY, filter_user_sessions
from playmart.operators.fingerprints import deduplicate_by_fingerprint
from playmart.operators.sequences import with_next_time


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, event counts and entry and exit pages.

    Exact duplicate events count once. The first and last events are found with min/max aggregates,
    which avoids sorting each session.
    """
    order_columns = ["ts", "item_in_session", "page"]
    valid_events = (
        filter_user_sessions(events)
        .filter(is_valid_epoch_ms("ts"))
        .withColumn("is_song", F.isnotnull("song"))
    )
    distinct_events = deduplicate_by_fingerprint(
        valid_events, [*SESSION_KEY, *order_columns, "is_song"]
    )
    sort_key = F.struct(*order_columns)
    return distinct_events.groupBy(*SESSION_KEY).agg(
        instant(F.min("ts")).alias("started"),
        instant(F.max("ts")).alias("ended"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"),
        F.count("*").alias("events"),
        F.count_if("is_song").alias("song_events"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts before its midpoint.

    Only plays followed by another play count toward the rate. The next play must have a strictly
    later timestamp, and duplicate events count once.
    """
    columns = [*SESSION_KEY, "ts", "artist_name", "song", "length"]
    plays = filter_user_sessions(events).select(columns).dropna().distinct()
    hour_bucket = F.floor(F.col("ts") / HOUR_MS)
    played_ms = F.col("next_ts").cast("decimal(20,0)") - F.col("ts")
    return (
        with_next_time(plays, SESSION_KEY, "ts", hour_bucket, "next_ts")
        .groupBy("artist_name", "song")
        .agg(
            F.count("*").alias("plays"),
            F.count("next_ts").alias("followed_plays"),
            F.count_if(played_ms < F.col("length") * (SECOND_MS // 2)).alias("skips"),
        )
        .withColumn("skip_rate", F.try_divide("skips", "followed_plays"))
    )
