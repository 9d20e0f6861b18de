"""Verify that streams match batch results regardless of micro-batch boundaries or crash points."""

import itertools
import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, MINUTE_MS
from playmart.plans import etl
from playmart.plans import sql as plans_sql
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TIME, rejects_of
from playmart.sources.files import stream_lines
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse
from playmart.streaming import (
    activity,
    attribution,
    batches,
    loads,
    profiles,
    sql,
    visits,
)
from tests.cut_off import CrashingWarehouse
from tests.odd_tables import generate_edge_case_tables
from tests.small_delivery import (
    EVENTS,
    LATER_EVENTS,
    LOG_PATHS,
    format_log_lines,
    write_delivery,
)
from tests.support import (
    assert_matches_sql,
    assert_new_plays,
    assert_rows_equal,
    capture_physical_plans,
    write_files,
    write_parquet,
)


class EventLandingZone:
    """A landing directory that exposes batches of events as a Parquet streaming source."""

    def __init__(self, spark, folder):
        self._folder = folder
        self._numbers = itertools.count()
        self.stream = spark.readStream.schema(STAGING_EVENTS.schema).parquet(
            str(folder)
        )

    def land(self, events):
        write_parquet(self._folder / ".landing", STAGING_EVENTS, events)
        (self._folder / ".landing").rename(
            self._folder / f"{next(self._numbers)}.parquet"
        )


@pytest.fixture
def arrivals(spark, tmp_path):
    return EventLandingZone(spark, tmp_path)


def feed(start_query, warehouse, landing_zone, writes_per_batch, skipped=0):
    """Stream edge-case events out of order in three runs, crashing the second after each write."""
    events = generate_edge_case_tables(seed=1)[STAGING_EVENTS]
    random.Random(2).shuffle(events)
    for batch_index in range(3):
        landing_zone.land(events[batch_index::3])
        for num_writes in range(1, writes_per_batch + 1) if batch_index == 1 else ():
            # A replayed batch skips the write that already recorded its computed changes.
            crashing_warehouse = CrashingWarehouse(
                warehouse, max(num_writes - skipped, 1)
            )
            with pytest.raises(StreamingQueryException, match="cut off"):
                start_query(crashing_warehouse, landing_zone.stream).awaitTermination()
        start_query(
            Warehouse(warehouse.spark, warehouse.database), landing_zone.stream
        ).awaitTermination()
    return Warehouse(warehouse.spark, warehouse.database)


@pytest.mark.parametrize(
    ("start", "table", "expected"),
    [
        (activity.count_hourly_activity, activity.HOURLY_ACTIVITY, sql.HOURLY_COUNTS),
        (activity.chart_trending_songs, activity.TRENDING_SONGS, sql.TRENDING_CHARTS),
        (visits.track_visits, visits.VISITS, sql.USER_VISITS),
        (
            attribution.link_adverts_to_upgrades,
            attribution.ADVERT_UPGRADES,
            sql.ADVERTS_BEFORE_UPGRADES,
        ),
    ],
    ids=["hourly", "trending", "visits", "adverts"],
)
def test_ledger_backed_job_handles_late_events_and_restarts(
    warehouse, arrivals, odd, start, table, expected
):
    recovered_warehouse = feed(
        start, warehouse, arrivals, writes_per_batch=2, skipped=table is visits.VISITS
    )
    result_df = recovered_warehouse.read(table).drop("day")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, expected, odd)


def test_profile_stream_handles_late_events_and_restarts(warehouse, arrivals, odd):
    recovered_warehouse = feed(
        profiles.track_profiles, warehouse, arrivals, writes_per_batch=2, skipped=1
    )
    assert_matches_sql(
        recovered_warehouse.read(profiles.USER_PROFILES).drop("bucket"),
        sql.CURRENT_PROFILES,
        odd,
    )


def test_batch_keeps_one_profile_per_user_and_rewrites_only_affected_buckets(
    warehouse, arrivals
):
    file_snapshots = []
    for ts, user_ids in ((5, range(100)), (9, [7]), (1, [7])):
        arrivals.land([{"user_id": str(user_id), "ts": ts} for user_id in user_ids])
        profiles.track_profiles(warehouse, arrivals.stream).awaitTermination()
        profiles_df = warehouse.read(profiles.USER_PROFILES)
        expected = [
            (str(user_id), 9 if file_snapshots and user_id == 7 else 5)
            for user_id in range(100)
        ]
        assert_rows_equal(profiles_df.select("user_id", "last_ts"), expected)
        file_snapshots.append(set(profiles_df.inputFiles()))
    assert (
        len(file_snapshots[0] - file_snapshots[1])
        == len(file_snapshots[1] - file_snapshots[2])
        == 1
    )


def test_ledger_recovers_from_crash_during_compaction(
    warehouse, arrivals, odd, monkeypatch
):
    monkeypatch.setattr(batches, "OPEN_BATCHES", 1)
    recovered_warehouse = feed(
        activity.chart_trending_songs,
        warehouse,
        arrivals,
        writes_per_batch=4,
        skipped=1,
    )
    assert_matches_sql(
        recovered_warehouse.read(activity.TRENDING_SONGS), sql.TRENDING_CHARTS, odd
    )


@pytest.mark.parametrize(
    ("start", "table", "rows_a_day"),
    [
        (activity.chart_trending_songs, activity.TRENDING_SONGS_LEDGER, 1),
        (visits.track_visits, visits.VISITS, 3),
    ],
    ids=["trending", "visits"],
)
def test_partition_count_and_rewritten_rows_stay_bounded_across_batches(
    spark, warehouse, arrivals, monkeypatch, start, table, rows_a_day
):
    monkeypatch.setattr(batches, "OPEN_BATCHES", 2)
    base_event = {"artist_name": "Ann", "song": "Alpha"}
    seen_files = set()
    for batch_index in range(9):
        event_ts = batch_index // 2 * DAY_MS + batch_index % 2 * MINUTE_MS
        arrivals.land(
            [base_event | {"user_id": user_id, "ts": event_ts} for user_id in "123"]
        )
        start(warehouse, arrivals.stream).awaitTermination()
        new_files = set(warehouse.read(table).inputFiles()) - seen_files
        assert not new_files or spark.read.parquet(*new_files).count() == rows_a_day
        assert len(warehouse.partitions(table)) <= batch_index // 2 + 1
        seen_files |= new_files
    assert len(seen_files) >= 4
    if table is activity.TRENDING_SONGS_LEDGER:
        assert spark.table(f"{warehouse.database}.{table.name}_open").count() == 1


def test_timestamps_are_appended_exactly_once(spark, arrivals, odd):
    warehouse = Tables(spark, odd).working_copy(TIME)
    initial_loads = warehouse.loads(TIME)
    recovered_warehouse = feed(
        loads.extend_time, warehouse, arrivals, writes_per_batch=1
    )
    appended_df = recovered_warehouse.read_loads(
        TIME, *(recovered_warehouse.loads(TIME) - initial_loads)
    )
    assert_matches_sql(appended_df, plans_sql.NEW_TIME_ROWS, odd)


def test_plays_are_appended_exactly_once(spark, arrivals, odd):
    tables = Tables(spark, odd)
    warehouse = tables.working_copy(SONGPLAYS)
    initial_loads = warehouse.loads(SONGPLAYS)

    def start_query(target, events_df):
        return loads.extend_songplays(target, events_df, tables.read)

    recovered_warehouse = feed(start_query, warehouse, arrivals, writes_per_batch=1)
    appended_df = recovered_warehouse.read_loads(
        SONGPLAYS, *(recovered_warehouse.loads(SONGPLAYS) - initial_loads)
    )
    assert_new_plays(appended_df, plans_sql.UNSEEN_PLAYS, odd, beside_stored=True)


def test_running_fact_stream_matches_songs_loaded_by_another_process(
    spark, warehouse, arrivals, tmp_path_factory
):
    other_warehouse = Warehouse(
        spark, f"{warehouse.database}_other", str(warehouse.root)
    )
    base_event = {
        "user_id": "9",
        "artist_name": "Cy",
        "song": "Delta",
        "length": Decimal(100),
    }
    arrivals.land([base_event | {"ts": 1}])
    query = loads.extend_songplays(warehouse, arrivals.stream, interval="1 second")
    try:
        query.processAllAvailable()
        etl.load_delivery(
            other_warehouse, write_delivery(tmp_path_factory.mktemp("songs"), [])
        )
        arrivals.land([base_event | {"ts": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse.read(SONGPLAYS).select("song_id"), [("SO4",)])


def test_stream_cannot_resume_after_warehouse_reset(warehouse, arrivals):
    arrivals.land([{"ts": 1}])
    loads.extend_time(warehouse, arrivals.stream).awaitTermination()
    etl.reset(warehouse)
    with pytest.raises(ValueError, match="was reset"):
        loads.extend_time(warehouse, arrivals.stream)


def test_log_lines_are_staged_or_rejected_exactly_once(spark, warehouse, tmp_path):
    def run_staging_stream(target):
        records_df = stream_lines(spark, str(tmp_path), bytes_per_batch=1)
        loads.stage_logs(target, records_df, LOG_PATHS).awaitTermination()

    # The truncated line is synthetic test data.
    write_files(tmp_path, {"11/a.json": format_log_lines([*EVENTS, "", '{"cut'])})
    with pytest.raises(StreamingQueryException, match="cut off"):
        run_staging_stream(CrashingWarehouse(warehouse, writes=1))
    write_files(
        tmp_path,
        {
            "12/b.json": format_log_lines(LATER_EVENTS),
            "12/c.json": format_log_lines(EVENTS),
        },
    )
    run_staging_stream(warehouse)
    run_staging_stream(warehouse)

    assert len(warehouse.loads(STAGING_EVENTS)) == 3
    staged_df = warehouse.read(STAGING_EVENTS).select("user_id", "level", "ts")
    assert_rows_equal(
        staged_df, [event[:3] for event in [*EVENTS, *LATER_EVENTS, *EVENTS]]
    )
    rejects_df = warehouse.read(rejects_of(STAGING_EVENTS)).select(
        "file_path", "raw_text"
    )
    assert_rows_equal(rejects_df, [("11/a.json", '{"cut')])


def test_late_event_merges_two_visits_across_week_boundary(warehouse, arrivals):
    week_start_ms = 4 * DAY_MS

    def ingest_and_read_visits(*minute_offsets):
        arrivals.land(
            [
                {"user_id": "1", "ts": week_start_ms + round(m * MINUTE_MS)}
                for m in minute_offsets
            ]
        )
        visits.track_visits(warehouse, arrivals.stream).awaitTermination()
        return warehouse.read(visits.VISITS).select(
            F.day("started"), F.day("ended"), "events"
        )

    assert_rows_equal(
        ingest_and_read_visits(-30, 30, 60.001), [(4, 4, 1), (5, 5, 1), (5, 5, 1)]
    )
    assert_rows_equal(ingest_and_read_visits(0), [(4, 5, 3), (5, 5, 1)])


def test_late_event_is_merged_into_visit_ending_weeks_later(warehouse, arrivals):
    long_visit_timestamps = range(0, 20 * DAY_MS, 30 * MINUTE_MS)
    for timestamps in (long_visit_timestamps, [DAY_MS + 1]):
        arrivals.land([{"user_id": "77", "ts": ts} for ts in timestamps])
        visits.track_visits(warehouse, arrivals.stream).awaitTermination()
    assert_rows_equal(
        warehouse.read(visits.VISITS).select("events"),
        [(len(long_visit_timestamps) + 1,)],
    )


def test_batch_without_valid_events_leaves_charts_unchanged(warehouse, arrivals):
    for event in (
        {"artist_name": "Ann", "song": "Alpha", "ts": 0},
        {"song": "Untimed"},
    ):
        arrivals.land([event])
        activity.chart_trending_songs(warehouse, arrivals.stream).awaitTermination()
        assert warehouse.read(activity.TRENDING_SONGS).count() == 4


def test_ranking_parallelism_scales_with_pane_count(
    spark, warehouse, arrivals, monkeypatch
):
    monkeypatch.setattr(activity, "ENTRIES_PER_TASK", 10, raising=False)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    arrivals.land(
        [
            {"artist_name": "Ann", "song": f"{n:05}", "ts": 0}
            for n in range(10 * num_tasks)
        ]
    )
    plans = capture_physical_plans(
        spark,
        lambda: activity.chart_trending_songs(
            warehouse, arrivals.stream
        ).awaitTermination(),
    )
    partition_counts = re.findall(
        r"hashpartitioning\(artist_name#\d+, song#\d+, (\d+)\)", "".join(plans)
    )
    assert set(partition_counts) == {str(num_tasks)}
    charts_df = warehouse.read(activity.TRENDING_SONGS).select("rank", "song")
    assert_rows_equal(charts_df, [(n + 1, f"{n:05}") for n in range(5)] * 4)
