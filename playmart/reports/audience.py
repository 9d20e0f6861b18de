"""Audience reports: demographics, engagement, retention and paid conversion.

Per-user window partitions hold at most one row per day or week, regardless of user activity.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.instants import (
    SECOND_MS,
    is_valid_epoch_ms,
    utc_day,
    week_start,
)
from playmart.functions.listening import is_known_user, listeners, count_plays
from playmart.operators.enrichment import enrich
from playmart.operators.joins import lookup_join, union_by_name
from playmart.storage.scratch import materialize


def audience_cube(plays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and listeners by gender, level and release decade, including all subtotals.

    ``totalled`` is the grouping ID, which distinguishes subtotals from null values: it adds 4 if
    gender is rolled up, 2 for level and 1 for decade. If a key has multiple genders or years, the
    minimum is used.
    """
    genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    decades = (
        songs.filter(F.col("year") > 0)
        .groupBy("song_id")
        .agg(F.min(F.col("year") - F.col("year") % 10).alias("decade"))
    )
    user_plays = count_plays(
        enrich(plays, decades, ["song_id"]), "user_id", "level", "decade"
    )
    return (
        lookup_join(user_plays, genders, "user_id")
        .cube("gender", "level", "decade")
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("plays").alias("plays"),
            listeners().alias("listeners"),
        )
        .select("totalled", "gender", "level", "decade", "plays", "listeners")
    )


def listening_profiles(plays: DataFrame) -> DataFrame:
    """Summarize each known user's play volume, variety, longest daily streak and top artist."""
    user_plays = plays.filter(is_known_user())
    daily = user_plays.groupBy(
        "user_id", F.unix_date(F.to_date("start_time")).alias("day")
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_streak_start = ~F.lag("day").over(user_window).eqNullSafe(F.col("day") - 1)
    streak_start = F.max(F.when(F.col("after_break"), F.col("day"))).over(user_window)
    activity_stats = (
        daily.withColumn("after_break", is_streak_start)
        .withColumn("streak", (F.col("day") - streak_start + 1).cast("bigint"))
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.count("*").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            (F.sum("paid") / F.sum("plays")).alias("paid_share"),
        )
    )
    song_counts = user_plays.groupBy("user_id").agg(
        F.count_distinct("song_id").alias("songs")
    )
    top_artist = F.min(F.struct(-F.col("plays"), "artist_id"))["artist_id"]
    artist_stats = (
        count_plays(user_plays, "user_id", "artist_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("artists"), top_artist.alias("top_artist_id"))
    )
    return (
        activity_stats.join(song_counts, "user_id")
        .join(artist_stats, "user_id")
        .select(
            "user_id",
            "plays",
            "songs",
            "artists",
            "first_play",
            "last_play",
            "active_days",
            "longest_streak",
            "paid_share",
            "top_artist_id",
        )
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each active day, count new users and exact distinct users in each trailing window.

    On any given day, a user is attributed to their most recent active day. Users are therefore
    pre-aggregated by active day and days until their next activity, and only those counts are
    exploded across the following days.
    """
    max_window = max(window_days)
    user_days = (
        events.filter(is_known_user() & is_valid_epoch_ms("ts"))
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_as_latest = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window)
    )
    user_counts = (
        user_days.select(
            "day",
            days_as_latest.alias("days_as_latest"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_as_latest", "is_first")
        .agg(F.count("*").alias("users"))
    )
    age_days = F.col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    return (
        user_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1))
        )
        .groupBy(F.date_add("day", age_days).alias("day"))
        .agg(
            *(
                count_users_if(age_days < days).alias(f"active_{days}d")
                for days in window_days
            ),
            count_users_if((age_days == 0) & F.col("is_first")).alias("new_users"),
            F.min(age_days).alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    user_weeks = (
        plays.filter(is_known_user())
        .select("user_id", week_start("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def funnel(events: DataFrame, steps: Sequence[Column]) -> DataFrame:
    """Compute the known user count, conversion rate and mean time to convert for each step.

    Each step is a predicate on events and must occur strictly after the previous step. A single
    scan records when each user matched each predicate. Each step's timestamps are then joined to
    one row per user who reached the previous step, so a user's events are never sorted or collected.
    """
    matched_steps = F.array(
        *(F.when(step, step_num) for step_num, step in enumerate(steps, start=1))
    )
    step_events = materialize(
        events.filter(is_known_user() & F.isnotnull("ts") & reduce(operator.or_, steps))
        .select("user_id", F.explode(matched_steps).alias("step"), "ts")
        .dropna()
        .groupBy("user_id", "step", F.when(F.col("step") > 1, F.col("ts")))
        .agg(F.min("ts").alias("ts"))
        .select("user_id", "step", "ts")
    )
    step_users = step_events.filter("step = 1").select(
        "user_id", F.col("ts").alias("reached")
    )
    totals = [step_users.agg(F.lit(1).alias("step"), F.count("reached").alias("users"))]
    for step_num in range(2, len(steps) + 1):
        prev_users = step_users.select("user_id", F.col("reached").alias("before"))
        step_users = materialize(
            lookup_join(
                step_events.filter(F.col("step") == step_num),
                prev_users,
                "user_id",
                "inner",
            )
            .filter(F.col("ts") > F.col("before"))
            .groupBy("user_id")
            .agg(F.min("ts").alias("reached"), F.min("before").alias("before"))
        )
        elapsed_ms = F.col("reached").cast("decimal(20,0)") - F.col("before")
        totals.append(
            step_users.agg(
                F.lit(step_num).alias("step"),
                F.count("*").alias("users"),
                F.sum(elapsed_ms).cast("double").alias("waited_ms"),
            )
        )
    summary = union_by_name(totals).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("steps")
    )
    prev_user_count = F.get("steps", F.col("step") - 2)["users"]
    return summary.select("steps", F.inline("steps")).select(
        "step",
        "users",
        F.try_divide("users", prev_user_count).alias("conversion"),
        F.try_divide(F.col("waited_ms") / SECOND_MS, "users").alias("mean_seconds"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the paid conversion funnel: free play, plans page, upgrade, paid play."""
    page, level = F.col("page"), F.col("level")
    is_play = page == "Play"
    steps = [
        is_play & (level == "free"),
        page == "Plans",
        page == "Upgrade",
        is_play & (level == "paid"),
    ]
    return funnel(events, steps)
