"""Approximate reports that use fixed-size sketches where exact aggregation is expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import (
    is_valid_epoch_ms,
    month_start,
    utc_day,
    week_start,
)
from playmart.functions.listening import (
    SESSION_KEY,
    filter_user_sessions,
    is_known_user,
)

# A sketch with 2 ** n registers takes at most 2 ** n bytes and has a relative error of about
# 1.04 / 2 ** (n / 2).
DAY_SKETCH_BITS = 15
ARTIST_SKETCH_BITS = 13

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000


def _user_sketch(lg_config_k: int) -> Column:
    # Hash the id first, because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("user_id"), lg_config_k)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per UTC day with its event count and a HyperLogLog sketch of its user ids."""
    return (
        events.filter(F.isnotnull("user_id") & is_valid_epoch_ms("ts"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count("*").alias("events"), _user_sketch(DAY_SKETCH_BITS).alias("users"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated users by day, week, month and overall.

    A day may have several sketches, for example when late-arriving events are sketched separately.
    """
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "events", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_artist_reach(plays: DataFrame) -> DataFrame:
    """Count plays and estimate distinct listeners per artist and month, for known users only."""
    return (
        plays.filter(is_known_user())
        .groupBy(month_start("start_time").alias("month"), "artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(_user_sketch(ARTIST_SKETCH_BITS)).alias(
                "approx_listeners"
            ),
        )
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, grouped by the week each session starts in."""
    sessions = (
        filter_user_sessions(events)
        .filter(is_valid_epoch_ms("ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            (F.max("ts") - F.min("ts")).alias("duration_ms"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    weekly_stats = sessions.groupBy(
        week_start(utc_day("first_ts")).alias("week_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.percentile_approx("duration_ms", fractions, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return weekly_stats.select(
        "*", F.posexplode("quantiles").alias("position", "duration_ms")
    ).select(
        "week_start",
        F.get(F.lit(list(percentiles)), "position").alias("percent"),
        "sessions",
        "duration_ms",
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the songs with at least ``min_share`` of all logged plays, using bounded memory.

    The first pass finds candidates with ``2 / min_share`` Misra-Gries counters, which guarantees no
    false negatives. The second pass counts each candidate exactly and all other songs as one group.
    """
    plays = events.select("artist_name", "song").dropna()
    hashed_plays = plays.withColumn("song_hash", F.xxhash64("artist_name", "song"))
    candidates = hashed_plays.freqItems(["song_hash"], min_share / 2).select(
        F.explode("song_hash_freqItems").alias("song_hash"),
        F.lit(True).alias("is_candidate"),
    )
    counts = (
        hashed_plays.join(F.broadcast(candidates), "song_hash", "left")
        .groupBy(
            *(F.when(F.col("is_candidate"), F.col(c)).alias(c) for c in plays.columns)
        )
        .agg(F.count("*").alias("approx_plays"))
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("songs"),
        F.sum("approx_plays").alias("total_plays"),
    )
    return counts_with_total.select(F.inline("songs"), "total_plays").filter(
        F.isnotnull("song")
        & (F.col("approx_plays") / F.col("total_plays") >= min_share)
    )
