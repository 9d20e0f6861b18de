"""Data quality checks to run on staging tables before loading the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import is_valid_epoch_ms, utc_day
from playmart.operators.sequences import with_next, with_previous
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.storage.scratch import materialize

# Staging columns that map to required star schema columns.
DOWNSTREAM_REQUIRED_COLUMNS = {
    STAGING_EVENTS: ("ts", "user_id"),
    STAGING_SONGS: ("song_id", "artist_id"),
}

# Width limit for each staging string column, taken from its narrowest target column.
DOWNSTREAM_WIDTH_LIMITS = {
    STAGING_EVENTS: {
        **USERS.widths,
        "location": SONGPLAYS.widths["location"],
        "user_agent": SONGPLAYS.widths["user_agent"],
    },
    STAGING_SONGS: {
        "song_id": SONGS.widths["song_id"],
        "artist_id": ARTISTS.widths["artist_id"],
        "title": SONGS.widths["title"],
        "artist_name": ARTISTS.widths["name"],
        "artist_location": ARTISTS.widths["location"],
    },
}

_WORD_BITS = 64


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count and not-null check result in a single scan."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    ]
    null_counts = df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
    return null_counts.withColumn("passed", F.col("null_rows") == 0)


def count_width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return each column's over-limit row count and maximum UTF-8 byte length in a single scan."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("max_bytes"),
            F.count_if(F.octet_length(name) > limit).alias("too_wide_rows"),
            F.max(F.octet_length(name)).alias("widest_bytes"),
        )
        for name, limit in widths.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, empty string count, exact distinct count and mode.

    All columns are profiled in a single scan. Ties for the mode resolve to the smallest string.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
    frequencies = (
        df.select(F.posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    # Ensure one output row per column even when the table is empty.
    placeholders = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("n"),
    )
    mode = F.min(F.when(F.isnotnull("value"), F.struct(-F.col("n"), "value", "n")))
    return (
        frequencies.unionByName(placeholders)
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("n")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias(
                "empty_rows"
            ),
            F.count("value").alias("distinct_values"),
            mode["value"].alias("top_value"),
            F.coalesce(mode["n"], F.lit(0)).alias("top_value_rows"),
        )
        .drop("position")
    )


def daily_volumes(
    events: DataFrame, lookback_days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Compare each UTC day's event count with a rolling median baseline, ``usual_events``.

    The baseline covers the previous ``lookback_days`` regular days. A regular day has at least a
    quarter of the event-weighted median daily volume, and another such day within a week.

    Every date from the first to the last regular day gets a row, even without events. Its
    ``verdict`` is low or high if it deviates from the baseline by more than ``tolerance``, and null
    until there is enough history. A day is also high if its count exceeds ``distinct_events`` (by
    user and timestamp) by the same margin, which detects duplicate deliveries even on low-volume
    days. Dates outside the range, e.g. from late-arriving events or unset clocks, are ``stray``.
    """
    count_exprs = F.count("*"), F.count_distinct(F.struct("user_id", "ts"))
    daily = (
        events.filter(is_valid_epoch_ms("ts")).groupBy(utc_day("ts")).agg(*count_exprs)
    )
    daily = materialize(daily.toDF("day", "events", "distinct_events"))
    weighted_median = daily.agg(F.percentile("events", 0.5, F.col("events"))).first()[0]
    # All days belong to a single group, which is processed in yearly chunks.
    window_args = (["log"], ["day"], F.year("day"))
    candidates = daily.filter(4 * F.col("events") >= weighted_median).withColumn(
        "log", F.isnotnull("day")
    )
    candidates = with_next(
        with_previous(candidates, *window_args, "day", ["before"]),
        *window_args,
        "day",
        ["after"],
    )
    min_gap_days = F.least(F.datediff("day", "before"), F.datediff("after", "day"))
    regular_days = materialize(
        candidates.filter(min_gap_days <= 7).select("log", "day", "events")
    )

    lag_columns = [f"events_{n}_back" for n in range(1, lookback_days + 1)]
    entries = regular_days.withColumn("entry", F.struct("events", "day"))
    sorted_counts = F.sort_array(F.array(*lag_columns))["events"]
    median = (
        sorted_counts[(lookback_days - 1) // 2] + sorted_counts[lookback_days // 2]
    ) / 2
    fill_start = F.coalesce(F.date_add(F.col(lag_columns[0])["day"], 1), "day")
    date_spine = with_previous(entries, *window_args, "entry", lag_columns).select(
        F.explode(F.sequence(F.unix_date(fill_start), F.unix_date("day"))).alias("day"),
        F.when(F.isnotnull(lag_columns[-1]), median).alias("usual_events"),
        "log",
    )
    event_count = F.col("events")
    baseline = F.col("usual_events")
    verdict = (
        F.when(F.isnull("log"), "stray")
        .when(event_count < baseline * (1 - tolerance), "low")
        .when(
            event_count > F.least(baseline, "distinct_events") * (1 + tolerance), "high"
        )
        .when(F.isnotnull(baseline), "usual")
    )
    days = date_spine.withColumn("day", F.date_from_unix_date("day")).join(
        daily, "day", "full"
    )
    days = days.fillna(0, ["events", "distinct_events"])
    return days.select(
        "day", "events", "distinct_events", baseline, verdict.alias("verdict")
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Find sessions with missing or duplicate records, based on their item sequence numbers.

    Items are tracked in a bitmap of 64-bit words. A typical session is shuffled as a single word,
    a very large one is split across many, and no sort is needed.
    """
    item = F.col("item_in_session")
    word_index = F.floor(item / _WORD_BITS)
    # If an item sets a word's last bit, also emit the next word to detect a gap starting there.
    word_indices = F.sequence(
        word_index, F.floor((item.cast("bigint") + 1) / _WORD_BITS)
    )
    is_item_word = F.col("word") == word_index
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), item % _WORD_BITS)
    bitmap_words = (
        events.filter(F.isnotnull("session_id") & (item >= 0))
        .select("session_id", item, F.explode(word_indices).alias("word"))
        .groupBy("session_id", "word")
        .agg(
            F.bit_or(F.when(is_item_word, bit_mask).otherwise(0)).alias("seen"),
            F.count_if(is_item_word).alias("events"),
            F.max(item).alias("last_item"),
        )
    )
    missing_bits = F.bitwise_not("seen")
    # x & -x isolates the lowest set bit, but the negation overflows if only the sign bit is set.
    lowest_bit = missing_bits.bitwiseAND(F.try_subtract(F.lit(0), missing_bits))
    trailing_zeros = F.when(missing_bits == -(1 << 63), 63).otherwise(
        F.bit_count(lowest_bit - 1)
    )
    first_gap = F.when(missing_bits != 0, F.col("word") * _WORD_BITS + trailing_zeros)
    sessions = bitmap_words.groupBy("session_id").agg(
        F.sum("events").alias("events"),
        F.max("last_item").alias("last_item"),
        F.sum(F.bit_count("seen")).alias("items"),
        F.when(F.min("word") > 0, 0).otherwise(F.min(first_gap)).alias("first_hole"),
    )
    missing_count = F.col("last_item") - F.col("items") + 1
    duplicate_count = F.col("events") - F.col("items")
    return sessions.filter((missing_count > 0) | (duplicate_count > 0)).select(
        "session_id",
        "events",
        "last_item",
        missing_count.alias("missing_items"),
        F.when(missing_count > 0, F.col("first_hole"))
        .cast("int")
        .alias("first_missing"),
        duplicate_count.alias("surplus_rows"),
    )
