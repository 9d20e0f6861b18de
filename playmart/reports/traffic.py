"""Traffic reports: usage over time, peak concurrency and error rates by platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.instants import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    calendar_fields,
    floor_ms,
    is_valid_epoch_ms,
    instant,
    utc_day,
    weekday,
)
from playmart.functions.listening import listeners
from playmart.functions.text import empty_to_null
from playmart.operators.fingerprints import deduplicate_by_fingerprint
from playmart.operators.joins import union_by_name

_CALENDAR_COLUMNS = ["year", "month", "day"]


def plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 hours of the week. Sunday is weekday 0."""
    counts = plays.groupBy(
        weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        listeners().alias("listeners"),
    )
    week_hours = plays.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.floor(F.col("id") / 24).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return week_hours.join(F.broadcast(counts), ["weekday", "hour"], "left").fillna(0)


def calendar_rollup(plays: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners and songs per day, month, year and overall.

    Each listener or song is counted only on its first day in a period. This makes the distinct
    counts additive, so all four grains roll up from a few rows per day instead of the fact table.
    """
    day = F.to_date("start_time").alias("date")
    member_columns = {"listeners": empty_to_null("user_id"), "songs": F.col("song_id")}
    member_structs = [
        F.struct(F.lit(k).alias("kind"), m.alias("member"))
        for k, m in member_columns.items()
    ]
    daily_counts = (
        plays.select(day, F.inline(F.array(*member_structs)))
        .groupBy("kind", "member", "date")
        .count()
    )

    previous_date = F.lag("date").over(
        Window.partitionBy("kind", "member").orderBy("date")
    )
    # The number of leading date parts (year, month) shared with the member's previous active date.
    parts_shared = (
        F.when(F.isnull(previous_date), -1)
        .when(F.year(previous_date) != F.year("date"), 0)
        .when(F.month(previous_date) != F.month("date"), 1)
        .otherwise(2)
    )
    partial_counts = (
        daily_counts.withColumn("parts_shared", parts_shared)
        .groupBy("kind", "date", "parts_shared")
        .agg(F.count("member").alias("members"), F.sum("count").alias("rows"))
    )
    date_parts = calendar_fields("date")
    periods = partial_counts.select(
        "*", F.posexplode(F.lit(["all", *_CALENDAR_COLUMNS])).alias("depth", "grain")
    )
    periods = periods.withColumns(
        {
            name: F.when(F.col("depth") > i, date_parts[name])
            for i, name in enumerate(_CALENDAR_COLUMNS)
        }
    )

    def sum_if(column: str, kind: str, condition: Column) -> Column:
        return F.sum(
            F.when((F.col("kind") == kind) & condition, F.col(column)).otherwise(0)
        )

    is_first_in_period = F.col("parts_shared") < F.col("depth")
    grand_total_placeholder = plays.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("grain")
    )
    return (
        union_by_name([periods, grand_total_placeholder])
        .groupBy("grain", *_CALENDAR_COLUMNS)
        .agg(
            sum_if("rows", "songs", F.lit(True)).alias("plays"),
            *(
                sum_if("members", kind, is_first_in_period).alias(kind)
                for kind in member_columns
            ),
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each UTC day's play count, peak concurrency and the time the peak was first reached.

    A play lasts for its song's length, which must be between one second and one day. Exact
    duplicate events count once. A sweep-line pass runs independently for each hour: a play that
    crosses an hour boundary is counted again at the start of the new hour, so each window partition
    holds at most one row per millisecond of that hour.
    """
    has_valid_length = F.col("length").between(1, DAY_MS // SECOND_MS)
    is_play = F.isnotnull("song") & is_valid_epoch_ms("ts") & has_valid_length
    plays = deduplicate_by_fingerprint(events.filter(is_play), ["ts", "length"])
    start = F.col("ts")
    end = F.col("end")
    hour = F.col("hour")
    hours_spanned = F.sequence(
        floor_ms(start, HOUR_MS), floor_ms(end, HOUR_MS), F.lit(HOUR_MS)
    )
    hourly_segments = plays.select(
        start, (start + (F.col("length") * SECOND_MS).cast("bigint")).alias("end")
    ).withColumn("hour", F.explode(hours_spanned))

    def build_delta(ts: Column, delta: int, is_play_start: Column) -> Column:
        return F.struct(
            ts.alias("at"), F.lit(delta).alias("by"), is_play_start.alias("starts")
        )

    start_delta = build_delta(F.greatest(start, hour), 1, start >= hour)
    end_delta = F.when(end < hour + HOUR_MS, build_delta(end, -1, F.lit(False)))
    net_deltas = (
        hourly_segments.select(F.inline(F.array(start_delta, end_delta)))
        .filter(F.isnotnull("at"))
        .groupBy("at")
        .agg(F.sum("by").alias("by"), F.count_if("starts").alias("started"))
    )
    hour_window = Window.partitionBy(floor_ms("at", HOUR_MS)).orderBy("at")
    concurrency = net_deltas.withColumn(
        "running",
        F.sum("by").over(hour_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        concurrency.filter("started > 0")
        .groupBy(utc_day("at").alias("day"))
        .agg(
            F.sum("started").alias("plays"),
            F.max("running").alias("peak"),
            instant(F.max_by("at", F.struct("running", -F.col("at")))).alias(
                "peak_time"
            ),
        )
    )


def platform(user_agent: str) -> Column:
    """Return the text between a user agent's first ``(`` and the next ``;`` or ``)``, or null."""
    match_with_paren = F.regexp_extract(user_agent, r"\A[^(]*+(\([^;)]*+)[;)]", 1)
    return F.when(match_with_paren != "", F.substr(match_with_paren, F.lit(2)))


def platform_error_rates(events: DataFrame) -> DataFrame:
    """Count events, known users and failed requests (status 4xx or 5xx) per platform and page."""
    is_error = F.col("status").rlike(r"\A[45][0-9]{2}\z")
    return (
        events.groupBy(platform("user_agent").alias("platform"), "page")
        .agg(
            F.count("*").alias("events"),
            listeners().alias("users"),
            F.count_if(is_error).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )
