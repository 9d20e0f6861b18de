"""Incrementally refreshed summary table of plays per day and song."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.listening import listeners
from playmart.operators.day_spans import DaySpans
from playmart.schemas import BIGINT, DATE, INT, SONGPLAYS, TEXT, Table, schema_of
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

DAILY_SONG_TOTALS = Table(
    "daily_song_totals",
    schema_of(
        song_id=TEXT,
        plays=BIGINT,
        paid_plays=BIGINT,
        listeners=BIGINT,
        refresh_no=INT,
        day=DATE,
    ),
    partitioned_by=("day",),
)

# Tracks the fact table loads included in the summary as of its last refresh.
SUMMARIZED_LOADS = Table(
    "daily_song_totals_progress", schema_of(refresh_no=INT, fact_version=INT, load=TEXT)
)


def daily_song_totals(plays: DataFrame) -> DataFrame:
    """Count plays, paid plays and distinct listeners per day and song."""
    return plays.groupBy(F.to_date("start_time").alias("day"), "song_id").agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        listeners().alias("listeners"),
    )


def refresh_daily_song_totals(warehouse: Warehouse) -> DataFrame:
    """Recompute day partitions that gained plays since the last refresh, including late arrivals.

    A rewrite of the fact table, such as a compaction or an erasure, triggers a full refresh.
    Progress is recorded last, so no days are skipped after an interruption.
    """
    warehouse.create(SONGPLAYS)
    version = warehouse.version(SONGPLAYS)
    loads = warehouse.loads(SONGPLAYS)
    progress = warehouse.read(SUMMARIZED_LOADS).collect()
    processed_loads = {row.load for row in progress if row.fact_version == version}
    is_rewritten = bool(progress) and not processed_loads
    if loads == processed_loads and not is_rewritten:
        return warehouse.read(DAILY_SONG_TOTALS)

    refresh_no = max((row.refresh_no for row in progress), default=0) + 1
    day = F.to_date("start_time")
    new_plays = warehouse.read_loads(SONGPLAYS, *(loads - processed_loads))
    # Safe to broadcast: the number of distinct dates stays small.
    days = F.broadcast(materialize(new_plays.select(day.alias("day")).distinct()))
    plays = warehouse.read_days(SONGPLAYS, DaySpans.of(days, F.col("day")))
    totals = daily_song_totals(plays.join(days, day == F.col("day"), "left_semi"))
    totals = totals.withColumn("refresh_no", F.lit(refresh_no)).hint("rebalance", "day")
    warehouse.overwrite_partitions(DAILY_SONG_TOTALS, totals)
    if is_rewritten:
        stale_days = warehouse.read(DAILY_SONG_TOTALS).select("day").subtract(days)
        warehouse.drop_partitions(
            DAILY_SONG_TOTALS, (row.day for row in stale_days.collect())
        )
    progress_rows = [(refresh_no, version, load) for load in loads]
    new_progress = warehouse.spark.createDataFrame(
        progress_rows, SUMMARIZED_LOADS.schema
    )
    warehouse.replace(SUMMARIZED_LOADS, new_progress.coalesce(1))
    return warehouse.read(DAILY_SONG_TOTALS)
