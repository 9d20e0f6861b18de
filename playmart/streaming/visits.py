"""Sessionize each user's events into visits, split by more than 30 minutes of inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.instants import (
    MINUTE_MS,
    epoch_micros,
    floor_ms,
    is_valid_epoch_ms,
    instant,
    utc_day,
)
from playmart.functions.listening import is_known_user
from playmart.operators.day_spans import DaySpans, build_day_filter
from playmart.operators.joins import prefilter_by_batch_keys, union_by_name
from playmart.schemas import BIGINT, DATE, TIMESTAMP_NTZ, TEXT, Table, schema_of
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import get_or_stage_changes, start_batch_loads

INACTIVITY_GAP_MS = 30 * MINUTE_MS

VISITS = Table(
    "visits",
    schema_of(
        user_id=TEXT,
        started=TIMESTAMP_NTZ,
        ended=TIMESTAMP_NTZ,
        events=BIGINT,
        song_events=BIGINT,
        day=DATE,
    ),
    partitioned_by=("day",),
)

_VISIT_COLUMNS = ["user_id", "first_ms", "last_ms", "events", "song_events"]


def aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per user and 30-minute tumbling window, which cannot span two visits."""
    return (
        events.groupBy("user_id", floor_ms("ts", INACTIVITY_GAP_MS))
        .agg(
            F.min("ts").alias("first_ms"),
            F.max("ts").alias("last_ms"),
            F.count("*").alias("events"),
            F.count("song").alias("song_events"),
        )
        .select(_VISIT_COLUMNS)
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge partial or complete visits that overlap or are at most 30 minutes apart.

    Pre-aggregation limits skew: the window sorts at most 48 partial visits per user per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_ms", "last_ms")
    prev_max_end_ms = F.max("last_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.isnull(prev_max_end_ms) | (
        F.col("first_ms") - prev_max_end_ms > INACTIVITY_GAP_MS
    )
    return (
        partial_visits.withColumn("opening", F.when(is_new_visit, F.col("first_ms")))
        .withColumn("opened", F.max("opening").over(user_window))
        .groupBy("user_id", F.col("opened").alias("first_ms"))
        .agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("events").alias("events"),
            F.sum("song_events").alias("song_events"),
        )
    )


def track_visits(
    warehouse: Warehouse, events: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains known users' visits in ``visits``, partitioned by end date.

    Each micro-batch is merged with its users' stored visits that are close in time, so a late
    event can merge two visits into one. Only partitions with changed visits are rewritten.
    """

    def load_batch(batch: DataFrame, load_id: str) -> None:
        staged = get_or_stage_changes(
            warehouse,
            VISITS,
            lambda: _recompute_affected_days(warehouse, batch),
            load_id,
        )
        warehouse.overwrite_partitions(VISITS, staged.filter(F.isnotnull("user_id")))
        empty_days = (
            staged.groupBy("day")
            .agg(F.count("user_id").alias("visits"))
            .filter("visits = 0")
        )
        warehouse.drop_partitions(VISITS, (row.day for row in empty_days.collect()))

    valid_events = events.filter(is_known_user() & is_valid_epoch_ms("ts")).select(
        "user_id", "ts", "song"
    )
    return start_batch_loads(warehouse, "visits", valid_events, load_batch, interval)


def _recompute_affected_days(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return all visits on the days a batch changes, plus one null-user marker row per day."""
    epoch_ms_columns = {"first_ms": _epoch_ms("started"), "last_ms": _epoch_ms("ended")}
    stored = warehouse.read(VISITS).withColumns(epoch_ms_columns)
    spans = DaySpans.of(batch, utc_day("ts")).widened(1)
    overlapping = stored.filter(
        spans.begin_by(F.col("day")) & spans.overlap("started", "day")
    )
    candidates = prefilter_by_batch_keys(
        overlapping, batch, spans.rows, ["user_id"]
    ).select(_VISIT_COLUMNS)
    merged = merge_visits(aggregate_partial_visits(batch).unionByName(candidates))
    changes = materialize(
        _compute_net_changes(_with_sign(merged, 1), _with_sign(candidates, -1))
    )

    affected_days = changes.select(utc_day("last_ms").alias("day")).distinct()
    visits = _compute_net_changes(
        _with_sign(stored.filter(build_day_filter(affected_days)), 1), changes
    ).withColumns(
        {
            "started": instant("first_ms"),
            "ended": instant("last_ms"),
            "day": utc_day("last_ms"),
        }
    )
    return union_by_name([visits, affected_days])


def _epoch_ms(timestamp_col: str) -> Column:
    return F.call_function("div", epoch_micros(timestamp_col), F.lit(1000))


def _with_sign(visits: DataFrame, sign: int) -> DataFrame:
    return visits.select(*_VISIT_COLUMNS, F.lit(sign).alias("sign"))


def _compute_net_changes(*deltas: DataFrame) -> DataFrame:
    """Sum the signs of identical visits and drop those that net to zero."""
    return (
        union_by_name(deltas)
        .groupBy(*_VISIT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
