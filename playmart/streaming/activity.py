"""Hourly activity counts and trending songs, updated incrementally from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType

from playmart.functions.instants import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    from_epoch_ms,
    is_valid_epoch_ms,
    utc_day,
)
from playmart.operators.day_spans import DaySpans
from playmart.operators.fingerprints import FINGERPRINT_COLUMNS, fingerprint_rows
from playmart.operators.joins import prefilter_by_batch_keys, find_new_rows
from playmart.operators.ranking import top_k_per_group
from playmart.schemas import BIGINT, TIMESTAMP_NTZ, INT, TEXT, Table, schema_of
from playmart.session import task_count
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import Ledger, define_ledger_table, start_batch_loads

_SECONDS_TYPE = DecimalType(28, 0)

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    schema_of(
        hour_start=TIMESTAMP_NTZ,
        level=TEXT,
        events=BIGINT,
        song_events=BIGINT,
        song_seconds=_SECONDS_TYPE,
    ),
)
HOURLY_ACTIVITY_LEDGER = define_ledger_table(
    "hourly_activity_ledger",
    ts=BIGINT,
    level=TEXT,
    is_song=BooleanType(),
    seconds=_SECONDS_TYPE,
    **dict.fromkeys(FINGERPRINT_COLUMNS, BIGINT),
)

TRENDING_SONGS = Table(
    "trending_songs",
    schema_of(
        window_start=TIMESTAMP_NTZ, rank=INT, artist_name=TEXT, song=TEXT, plays=BIGINT
    ),
)
TRENDING_SONGS_LEDGER = define_ledger_table(
    "trending_songs_ledger", pane_ms=BIGINT, artist_name=TEXT, song=TEXT, plays=BIGINT
)

WINDOW_MS = DAY_MS
SLIDE_MS = 6 * HOUR_MS

# Target ledger entries per task. A task holds them all in memory to aggregate and rank its windows.
ENTRIES_PER_TASK = 100_000


def count_hourly_activity(
    warehouse: Warehouse, events: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Aggregate events, plays and seconds played by hour and level into ``hourly_activity``.

    Redelivered events (identical in all columns) are deduplicated by timestamp and fingerprint,
    so each is counted once.
    """
    ledger = Ledger(warehouse, HOURLY_ACTIVITY_LEDGER)
    measures = ["events", "song_events", "song_seconds"]

    def load_batch(batch: DataFrame, load: str) -> None:
        ledger.begin(load)
        batch.persist()
        try:
            days = DaySpans.of(batch, F.col("day"))
            seen_events = prefilter_by_batch_keys(
                ledger.before(load, days), batch, days.rows, ["ts"]
            )
            new_events = ledger.record(find_new_rows(batch, seen_events), load)
        finally:
            batch.unpersist()
        hour = from_epoch_ms(floor_ms("ts", HOUR_MS)).alias("hour_start")
        batch_totals = new_events.groupBy(hour, "level").agg(
            F.count("*").alias("events"),
            F.count_if("is_song").alias("song_events"),
            F.coalesce(F.sum("seconds"), F.lit(0)).alias("song_seconds"),
        )
        totals = (
            batch_totals.unionByName(warehouse.read(HOURLY_ACTIVITY))
            .groupBy("hour_start", "level")
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        warehouse.replace(HOURLY_ACTIVITY, totals, load)

    derived_columns = {
        "is_song": F.isnotnull("song"),
        "seconds": F.when(F.isnotnull("song"), F.col("length")).cast(_SECONDS_TYPE),
        "day": utc_day("ts"),
    }
    valid_events = events.filter(is_valid_epoch_ms("ts")).withColumns(derived_columns)
    entries = fingerprint_rows(valid_events, ["ts", "level", *derived_columns])
    return start_batch_loads(warehouse, "hourly", entries, load_batch, interval)


def chart_trending_songs(
    warehouse: Warehouse, events: DataFrame, *, k: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``k`` most played songs per 24-hour sliding window in ``trending_songs``.

    Windows slide every six hours. Plays are pre-aggregated into six-hour panes, and only windows
    overlapping a batch's days are re-ranked. Panes are repartitioned by song before being exploded
    into their four windows, so the exploded rows are never shuffled. The task count scales with
    the number of panes to keep task size bounded.
    """
    song_key = ["artist_name", "song"]

    def aggregate_panes(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day", "pane_ms", *song_key).agg(
            F.sum("plays").alias("plays")
        )

    ledger = Ledger(warehouse, TRENDING_SONGS_LEDGER, aggregate_panes)
    pane_start = F.col("pane_ms")
    window_starts = F.sequence(
        pane_start - (WINDOW_MS - SLIDE_MS), pane_start, F.lit(SLIDE_MS)
    )
    first_day = F.to_date("window_start")
    last_day = F.to_date(
        F.timestamp_add("MILLISECOND", F.lit(WINDOW_MS - 1), "window_start")
    )

    def load_batch(batch: DataFrame, load: str) -> None:
        ledger.begin(load)
        counts = batch.groupBy(
            floor_ms("ts", SLIDE_MS).alias("pane_ms"), *song_key
        ).agg(F.count("*").alias("plays"))
        batch_entries = ledger.record(
            counts.withColumn("day", utc_day(pane_start)), load
        )
        days = DaySpans.of(batch_entries, F.col("day"))
        is_affected = days.overlap(first_day, last_day)
        panes = ledger.on_days(days.widened(1))
        num_tasks = task_count(
            warehouse.spark, panes.count(), ENTRIES_PER_TASK // 4, ENTRIES_PER_TASK
        )
        window_counts = (
            panes.repartition(num_tasks, *song_key)
            .withColumn("start_ms", F.explode(window_starts))
            .groupBy(from_epoch_ms("start_ms").alias("window_start"), *song_key)
            .agg(F.sum("plays").alias("plays"))
            .filter(is_affected)
        )
        top_songs = top_k_per_group(
            window_counts, ["window_start"], [F.desc("plays"), *song_key], k
        )
        unaffected_rows = warehouse.read(TRENDING_SONGS).filter(~is_affected)
        warehouse.replace(TRENDING_SONGS, top_songs.unionByName(unaffected_rows), load)

    plays = events.select(*song_key, "ts").dropna().filter(is_valid_epoch_ms("ts"))
    return start_batch_loads(warehouse, "trending", plays, load_batch, interval)
