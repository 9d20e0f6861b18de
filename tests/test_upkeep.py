"""Test repairs, erasures, song merges and summaries, with crashes injected between writes.

Expected results are computed by hand. The malformed records are synthetic test data.
"""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.matching.diagnosis import find_ambiguous_song_keys
from playmart.plans import erasure, repairs, song_merges, staging, summaries
from playmart.schemas import (
    ARTISTS,
    REPAIRED_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    USERS,
    rejects_of,
)
from playmart.storage.warehouse import Warehouse
from tests.cut_off import CrashingWarehouse
from tests.small_delivery import LOG_PATHS
from tests.support import assert_rows_equal, frame


def crash_and_rerun(warehouse, job, writes):
    """Crash a job after the given number of writes, then rerun it to completion twice."""
    with pytest.raises(ConnectionError):
        job(CrashingWarehouse(warehouse, writes))
    recovered_warehouse = Warehouse(warehouse.spark, warehouse.database)
    for _ in range(2):
        job(recovered_warehouse)
    return recovered_warehouse


def make_populated_warehouse(spark, table_rows):
    return Warehouse.scratch(
        spark, {table: frame(spark, table, rows) for table, rows in table_rows}
    )


def play(
    songplay_id, user_id="1", song="S1", artist="A1", session=None, day=1, level=None
):
    return (
        songplay_id,
        datetime(2025, 1, day, 23, 30),
        user_id,
        level,
        song,
        artist,
        session,
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_first_valid_repair_per_reject_is_applied_exactly_once(
    spark, warehouse, writes
):
    lines = [
        ("a", 1, '{"ts": 1}'),
        *(("a", line_no, '{"cut') for line_no in (2, 3, 4, 5)),
    ]
    records_df = frame(spark, "file_path string, line_no long, raw_text string", lines)
    staging.stage_logs(warehouse, records_df, LOG_PATHS)
    repairs_df = frame(
        spark,
        REPAIRED_RECORDS,
        [
            (9, "log", "a", 2, '{"ts": 9}'),
            (2, "log", "a", 2, '{"ts": "still bad"}'),
            (5, "log", "a", 2, '{"ts": 5}'),
            (6, "log", "a", 3, '{"ts": 5}'),
            (7, "log", "a", 4, " "),
            (8, "log", "a", 4, None),
            (1, "log", "a", 1, '{"ts": 100}'),
            (3, "song", "a", 5, "{}"),
            (4, "log", None, None, "{}"),
        ],
    )
    replay = partial(repairs.replay_repairs, repairs=repairs_df, log_paths=LOG_PATHS)
    recovered_warehouse = crash_and_rerun(warehouse, replay, writes)
    assert_rows_equal(
        recovered_warehouse.read(STAGING_EVENTS).select("ts"), [(1,), (5,), (5,)]
    )
    expected_rejects = [
        ("a", line_no, "malformed", None, '{"cut') for line_no in (4, 5)
    ]
    assert_rows_equal(
        recovered_warehouse.read(rejects_of(STAGING_EVENTS)), expected_rejects
    )


@pytest.mark.parametrize("writes", [1, 3])
def test_erasure_deletes_logged_out_session_rows_and_purges_user_from_files(
    spark, writes
):
    rows = [
        ("gone", 1),
        ("", 1),
        (None, 2),
        ("stays", 1),
        ("", 3),
        ("", None),
        ("gone", None),
    ]
    events = [
        {"user_id": user_id, "session_id": session_id} for user_id, session_id in rows
    ]
    plays = [
        play(1, "gone", session=2),
        play(2, "", session=1),
        play(3, "stays", session=2),
    ]
    warehouse = make_populated_warehouse(
        spark, [(STAGING_EVENTS, events), (SONGPLAYS, plays), (USERS, [("gone",)])]
    )
    warehouse.append(
        USERS, frame(spark, USERS, [("stays",), ("gone", None, None, "too wide")])
    )
    users_to_erase_df = frame(spark, "user_id string", [("gone",), ("",), (None,)])

    recovered_warehouse = crash_and_rerun(
        warehouse, lambda target: erasure.erase_users(target, users_to_erase_df), writes
    )
    assert_rows_equal(
        recovered_warehouse.read(STAGING_EVENTS).select("user_id", "session_id"),
        rows[3:6],
    )
    assert_rows_equal(recovered_warehouse.read(SONGPLAYS).select("songplay_id"), [(3,)])
    assert_rows_equal(recovered_warehouse.read(USERS).select("user_id"), [("stays",)])
    for file in Path(str(recovered_warehouse.root).removeprefix("file:")).rglob(
        "*.parquet"
    ):
        assert "gone" not in str(pq.ParquetFile(file).read().to_pylist()), file


def test_erasure_reports_table_versions_retained_from_earlier_runs(spark):
    warehouse = make_populated_warehouse(spark, [(USERS, [("gone",)])])
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.database}_later", str(warehouse.root)
    )
    retained_paths = erasure.erase_users(
        reopened_warehouse, frame(spark, "user_id string", [("gone",)])
    )
    assert retained_paths == [str(warehouse.root / "dim_users.data" / "1")]
    assert_rows_equal(reopened_warehouse.read(USERS), [])


def test_transitive_duplicate_songs_are_merged_into_smallest_id(spark):
    artists = [("A1", "Ann"), ("A2", "Ann"), ("A2", "Bo"), ("A3", "Bo")]
    songs = [(f"S{n}", "Alpha", f"A{n}", 0, 200.0) for n in (1, 2, 3)]
    songs.append(("S4", "Alpha", "A1", 0, 9.0))
    plays = [
        play(5),
        play(3, song="S3", artist="A3"),
        play(7, "2", "S2", "A2"),
        play(8, song="S9"),
    ]
    warehouse = make_populated_warehouse(
        spark, [(ARTISTS, artists), (SONGS, songs), (SONGPLAYS, plays)]
    )

    recovered_warehouse = crash_and_rerun(
        warehouse, song_merges.merge_duplicate_songs, writes=2
    )
    assert_rows_equal(
        recovered_warehouse.read(song_merges.MERGED_SONGS),
        [("S2", "S1", "A1"), ("S3", "S1", "A1")],
    )
    assert_rows_equal(recovered_warehouse.read(SONGS), [songs[0], songs[3]])
    merged_df = recovered_warehouse.read(SONGPLAYS).drop("location", "user_agent")
    assert_rows_equal(merged_df, [play(3), play(7, "2"), play(8, song="S9")])
    assert_rows_equal(
        find_ambiguous_song_keys(
            *map(recovered_warehouse.read, (STAGING_EVENTS, SONGS, ARTISTS))
        ),
        [],
    )


def test_refresh_overwrites_only_partitions_with_new_plays(spark):
    def list_second_day_files(target):
        totals_df = target.read(summaries.DAILY_SONG_TOTALS)
        return [file for file in totals_df.inputFiles() if "day=2025-01-02" in file]

    warehouse = make_populated_warehouse(
        spark, [(SONGPLAYS, [play(1), play(2, day=2), play(3, song="S2")])]
    )
    summaries.refresh_daily_song_totals(warehouse)
    original_files = list_second_day_files(warehouse)
    new_plays = [play(4, "", level="paid"), play(5, day=3)]
    warehouse.append(SONGPLAYS, frame(spark, SONGPLAYS, new_plays))

    recovered_warehouse = crash_and_rerun(
        warehouse, summaries.refresh_daily_song_totals, writes=1
    )
    assert_rows_equal(
        recovered_warehouse.read(summaries.DAILY_SONG_TOTALS),
        [
            ("S1", 2, 1, 1, 2, date(2025, 1, 1)),
            ("S2", 1, 0, 1, 2, date(2025, 1, 1)),
            ("S1", 1, 0, 1, 1, date(2025, 1, 2)),
            ("S1", 1, 0, 1, 2, date(2025, 1, 3)),
        ],
    )
    assert list_second_day_files(recovered_warehouse) == original_files != []

    recovered_warehouse.replace(
        SONGPLAYS, recovered_warehouse.read(SONGPLAYS).filter("songplay_id = 2")
    )
    assert_rows_equal(
        summaries.refresh_daily_song_totals(recovered_warehouse),
        [("S1", 1, 0, 1, 3, date(2025, 1, 2))],
    )
