"""End-to-end ETL tests on folders of JSON files. The malformed lines are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import etl, facts, maintenance, queries, staging
from playmart.plans.etl import LoadOptions
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    rejects_of,
)
from playmart.sources.files import read_numbered_lines
from playmart.storage.folders import Folder
from playmart.storage.warehouse import LoadRefused, Warehouse
from tests.small_delivery import (
    EVENTS,
    LATER_EVENTS,
    LOG_PATHS,
    BASE_TS_MS,
    format_log_lines,
    write_delivery,
)
from tests.small_delivery import SONGS as SONG_RECORDS
from tests.support import assert_rows_equal, export_tables, frame, write_files

FIRST_RUN_ROW_COUNTS = [11, 7, 5, 6, 4, 9, 5]


def counts(warehouse, decimals=0):
    """Return row counts for staged events, staged songs, users, songs, artists, time and plays."""
    return list(
        etl.count_table_rows(warehouse, etl.warehouse_tables(decimals)).values()
    )


def test_rebuild_populates_star_schema(warehouse, tmp_path):
    plays_df = etl.rebuild(warehouse, write_delivery(tmp_path))

    assert counts(warehouse) == FIRST_RUN_ROW_COUNTS
    assert_rows_equal(
        plays_df.select(
            F.minute("start_time"), "user_id", "level", "song_id", "artist_id"
        ),
        [
            (0, "1", "free", "SO1", "AR1"),
            (1, "1", "free", "SO1", "AR1"),
            (3, "2", "free", "SO4", "AR2"),
            (3, "2", "paid", "SO5", "AR2"),
            (7, "3", "free", "SO1", "AR1"),
        ],
    )
    assert_rows_equal(
        warehouse.read(USERS).select("user_id", "level"),
        [("", "free"), ("1", "paid"), ("2", "free"), ("2", "paid"), ("3", "paid")],
    )
    assert_rows_equal(
        warehouse.read(SONGS).select("song_id", "duration"),
        [
            ("SO1", 200.0),
            ("SO2", 181.0),
            ("SO3", 240.0),
            ("SO4", 100.0),
            *[("SO5", 150.0)] * 2,
        ],
    )
    assert_rows_equal(
        warehouse.read(ARTISTS),
        [
            ("AR1", "Ann", "Oslo", 60.0, 11.0),
            ("AR1", "Ann feat. Bo", "Oslo", 60.0, 11.0),
            ("AR2", "Cy", "", None, None),
            ("AR2", "Cy", "Lima", -13.0, -70.0),
        ],
    )
    assert_rows_equal(
        warehouse.read(TIME).filter(F.minute("start_time") == 0),
        [
            (datetime(2018, 11, 4, 0, 0, 0, 123_000), 0, 4, 44, 11, 2018, 0),
            (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
        ],
    )


def test_rebuild_with_decimals_matches_on_exact_durations(warehouse, tmp_path):
    delivery = write_delivery(tmp_path)
    etl.rebuild(warehouse, delivery)
    etl.rebuild(warehouse, delivery, LoadOptions(decimals=5))

    assert counts(warehouse, decimals=5) == [11, 7, 5, 6, 4, 9, 4]
    assert_rows_equal(
        warehouse.read(SONGS).filter("song_id = 'SO1'").select("duration"), [(200.4,)]
    )
    assert_rows_equal(
        warehouse.read(ARTISTS).filter("name = 'Ann'").select("latitude"), [(59.91,)]
    )


def test_packed_delivery_loads_same_row_counts_as_raw_files(warehouse, tmp_path):
    delivery = write_delivery(tmp_path)
    songs = [
        (path.name, path.read_text())
        for path in Path(delivery.song_folder).rglob("*.json")
    ]
    lines = [
        ("log", n, line)
        for n, line in enumerate(format_log_lines(EVENTS).splitlines(), start=1)
    ]
    folder = export_tables(
        tmp_path / "packed", {schemas.LOG_LINES: lines, schemas.SONG_FILES: songs}
    )
    table_paths = (f"{folder}/log_lines.parquet", f"{folder}/song_files.parquet")
    etl.rebuild(warehouse, etl.Delivery(*table_paths, LOG_PATHS, packed=True))
    assert counts(warehouse) == FIRST_RUN_ROW_COUNTS


@pytest.mark.parametrize(
    ("options", "plays"),
    [({}, 11), ({"skip_stored_plays": True}, 6), ({"new_rows_only": True}, 6)],
    ids=["all staged rows", "skipping stored plays", "new rows only"],
)
def test_incremental_load_inserts_only_new_dimension_keys(
    warehouse, tmp_path, options, plays
):
    etl.rebuild(warehouse, write_delivery(tmp_path / "first"))
    second_delivery = write_delivery(tmp_path / "second", LATER_EVENTS, [])
    etl.load_delivery(warehouse, second_delivery, LoadOptions(**options))

    assert counts(warehouse) == [13, 7, 6, 6, 4, 11, plays]
    assert_rows_equal(
        warehouse.read(USERS).filter("user_id = '1'").select("level"), [("paid",)]
    )
    assert warehouse.read(SONGPLAYS).select("songplay_id").distinct().count() == plays


def test_interrupted_load_resumes_on_restart(spark, warehouse, tmp_path):
    delivery = write_delivery(tmp_path)
    etl.rebuild(warehouse, delivery, LoadOptions(stop_after="dim_songs"))
    assert counts(warehouse) == [11, 7, 5, 6, 0, 0, 0]

    def restart_load():
        delivery_copy = etl.Delivery(
            delivery.log_folder, delivery.song_folder, LOG_PATHS
        )
        return etl.load_delivery(Warehouse(spark, warehouse.database), delivery_copy)

    assert restart_load() == ["dim_artists", "dim_time", "songplays"]
    assert restart_load() == []
    assert counts(warehouse) == FIRST_RUN_ROW_COUNTS


def test_interrupted_load_resumes_after_new_data_arrives(warehouse, tmp_path):
    etl.rebuild(
        warehouse, write_delivery(tmp_path), LoadOptions(stop_after="dim_users")
    )
    updated_delivery = write_delivery(tmp_path, [*EVENTS, *LATER_EVENTS])
    etl.load_delivery(warehouse, updated_delivery)
    assert counts(warehouse) == FIRST_RUN_ROW_COUNTS
    assert updated_delivery.load_name(warehouse) not in warehouse.loads(STAGING_EVENTS)


@pytest.mark.parametrize(
    "table", [STAGING_EVENTS, SONGPLAYS], ids=lambda table: table.name
)
@pytest.mark.parametrize("moment", ["before", "after"])
def test_crash_during_commit_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, monkeypatch, table, moment
):
    null_user_event = (None, "free", BASE_TS_MS + 300_000, "Cy", "Delta", 100.0)
    delivery = write_delivery(tmp_path, [*EVENTS, null_user_event, '{"cut'])
    original_rename = Folder.rename

    def rename_with_crash(folder, target):
        should_crash = f"/{table.name}.data/" in str(target)
        if not should_crash or moment == "after":
            original_rename(folder, target)
        if should_crash:
            raise ConnectionError("the run was cut off")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", rename_with_crash)
        etl.load_delivery(warehouse, delivery)

    reopened_warehouse = Warehouse(spark, warehouse.database)
    etl.load_delivery(reopened_warehouse, delivery)
    assert counts(reopened_warehouse) == [12, *FIRST_RUN_ROW_COUNTS[1:]]
    assert reopened_warehouse.read(rejects_of(table)).count() == 1


def test_malformed_and_invalid_records_are_quarantined_with_reason(warehouse, tmp_path):
    invalid_level_event = ("5", "premium", BASE_TS_MS, "Cy", "Delta", 100.0)
    delivery = write_delivery(
        tmp_path, [*EVENTS, invalid_level_event, "", '{"cut', '{"ts": "soon"}']
    )
    write_files(
        tmp_path / "songs", {"blank.json": " \n", "bad.json": '{\n"year": "old"}'}
    )
    etl.rebuild(warehouse, delivery)

    log_file = "2018/11/2018-11-04-events.json"
    assert_rows_equal(
        warehouse.read(rejects_of(STAGING_EVENTS)).drop("line_no"),
        [
            (log_file, "malformed", None, '{"cut'),
            (log_file, "bad_value", "ts", '{"ts": "soon"}'),
        ],
    )
    assert_rows_equal(
        warehouse.read(rejects_of(schemas.STAGING_SONGS)),
        [("bad.json", 1, "bad_value", "year", '{\n"year": "old"}')],
    )
    for table in (USERS, SONGPLAYS):
        rejected_df = warehouse.read(rejects_of(table)).select("user_id", "reason")
        assert_rows_equal(rejected_df, [("5", "too_wide:level")])
    assert counts(warehouse) == [12, 7, 5, 6, 4, 10, 5]


@pytest.mark.parametrize(
    ("extra_line", "expected"),
    [
        ('{"cut', [0, 7, 0, 0, 0, 0, 0]),
        (
            (None, "free", BASE_TS_MS + 300_000, "Cy", "Delta", 100.0),
            [12, 7, 5, 6, 4, 9, 0],
        ),
    ],
    ids=["bad line", "play without a user"],
)
def test_strict_load_stops_at_rejected_table(warehouse, tmp_path, extra_line, expected):
    delivery = write_delivery(tmp_path, [*EVENTS, extra_line])
    with pytest.raises(LoadRefused):
        etl.rebuild(warehouse, delivery, LoadOptions(strict=True))
    assert counts(warehouse) == expected


def test_rebuild_with_invalid_arguments_does_not_reset_tables(warehouse, tmp_path):
    delivery = write_delivery(tmp_path)
    etl.load_delivery(warehouse, delivery, LoadOptions(stop_after="staging_songs"))
    with pytest.raises(ValueError, match="no such folder"):
        etl.rebuild(warehouse, replace(delivery, song_folder=str(tmp_path / "sogns")))
    with pytest.raises(ValueError, match="cannot stop after"):
        etl.rebuild(warehouse, delivery, LoadOptions(stop_after="sogns"))
    assert counts(warehouse)[:2] == [11, 7]


def test_backfill_recovers_plays_of_late_arriving_songs_idempotently(
    warehouse, tmp_path
):
    etl.rebuild(warehouse, write_delivery(tmp_path / "first", EVENTS, SONG_RECORDS[:4]))
    late_delivery = write_delivery(tmp_path / "late", [], SONG_RECORDS[4:])
    etl.load_delivery(warehouse, late_delivery, LoadOptions(stop_after="staging_songs"))
    staging_dfs = [warehouse.read(table) for table in WAREHOUSE_TABLES[:2]]

    assert_rows_equal(
        facts.backfill_plays(warehouse, *staging_dfs).select("song_id"),
        [("SO4",), ("SO5",)],
    )
    assert_rows_equal(facts.backfill_plays(warehouse, *staging_dfs), [])
    assert counts(warehouse) == FIRST_RUN_ROW_COUNTS


def test_reset_empties_only_warehouse_tables(spark, warehouse, tmp_path):
    etl.rebuild(warehouse, write_delivery(tmp_path, [*EVENTS, '{"cut']))
    spark.range(3).write.saveAsTable(f"{warehouse.database}.bystander")
    for _ in range(2):
        etl.reset(warehouse)
        assert counts(warehouse) == [0] * 7
    assert warehouse.read(rejects_of(STAGING_EVENTS)).count() == 0
    assert spark.table(f"{warehouse.database}.bystander").count() == 3


def test_reset_creates_tables_matching_export_schemas(spark, sample):
    expected = [
        (table.name, name, ordinal, data_type, 0)
        for table in WAREHOUSE_TABLES
        for ordinal, (name, data_type) in enumerate(
            spark.read.parquet(f"{sample}/{table.name}.parquet").dtypes, start=1
        )
    ]
    assert len(expected) == 59
    assert_rows_equal(queries.reset_warehouse(spark, sample), expected)


def test_malformed_line_rejects_entire_file(spark, warehouse, tmp_path):
    files = {
        "good": format_log_lines(EVENTS),
        "bad": format_log_lines([*EVENTS[:2], "", "{", "}"]),
        "blank": "\n",
    }
    records_df = read_numbered_lines(spark, write_files(tmp_path, files))
    assert_rows_equal(
        staging.stage_clean_log_files(warehouse, records_df, LOG_PATHS),
        [("good", True, None, 11), ("bad", False, 4, 0), ("blank", True, None, 0)],
    )
    assert warehouse.read(STAGING_EVENTS).count() == 11


def test_month_reload_overwrites_only_that_month(warehouse, tmp_path):
    def read_staged_events(month):
        events_df = warehouse.read_with_origin(STAGING_EVENTS)
        return events_df.filter(F.col("file_path").startswith(month))

    def get_data_files(month):
        return {
            row[0]
            for row in read_staged_events(month).select("_metadata.file_path").collect()
        }

    events_by_path = {
        "2018/10/a": EVENTS[:2],
        "2018/11/b": EVENTS,
        "2018/11/x/c": EVENTS[:1],
    }
    folder = write_files(
        tmp_path,
        {path: format_log_lines(events) for path, events in events_by_path.items()},
    )
    staging.stage_log_months(warehouse, folder, LOG_PATHS, 1)
    october_files = get_data_files("2018/10/")

    write_files(
        tmp_path, {"2018/11/b": format_log_lines(LATER_EVENTS), "2018/11/x/c": ""}
    )
    staging.stage_log_months(warehouse, folder, LOG_PATHS, 2, "2018/11")
    summary_df = staging.summarize_staged_files(
        warehouse.read_with_origin(STAGING_EVENTS)
    )
    assert_rows_equal(
        summary_df,
        [
            ("2018/10/a", 1, 2, 1, BASE_TS_MS + 123, BASE_TS_MS + 123),
            ("2018/11/b", 2, 2, 2, BASE_TS_MS + 480_000, BASE_TS_MS + 540_000),
        ],
    )
    assert get_data_files("2018/10/") == october_files

    write_files(tmp_path, {"2018/11/b": "", "2018/10/x/d": format_log_lines(EVENTS)})
    staging.stage_log_months(warehouse, folder, LOG_PATHS, 3, "2018/11/")
    assert read_staged_events("2018/11/").count() == 0
    with pytest.raises(ValueError, match="only a part of a month"):
        staging.stage_log_months(warehouse, folder, LOG_PATHS, 4, "2018/10/x")
    assert get_data_files("2018/10/") == october_files


def test_month_reload_recovers_plays_from_rejected_file_idempotently(
    spark, warehouse, tmp_path
):
    def load_and_count_rows():
        etl.load_star_schema(warehouse, options=LoadOptions(skip_stored_plays=True))
        return counts(warehouse), warehouse.read(rejects_of(STAGING_EVENTS)).count()

    delivery = write_delivery(tmp_path, [*EVENTS, '{"cut'])
    staging.stage_songs(warehouse, delivery.song_records(spark))
    lines_df = read_numbered_lines(spark, delivery.log_folder)
    staging.stage_clean_log_files(warehouse, lines_df, LOG_PATHS)
    assert load_and_count_rows() == ([0, 7, 0, 6, 4, 0, 0], 0)
    for load_no in (2, 3):
        staging.stage_log_months(
            warehouse, delivery.log_folder, LOG_PATHS, load_no, "2018/11"
        )
        assert load_and_count_rows() == (FIRST_RUN_ROW_COUNTS, 1)


def test_month_reload_overwrites_rows_staged_by_regular_load(warehouse, tmp_path):
    delivery = write_delivery(tmp_path, [*EVENTS, '{"cut'])
    etl.load_delivery(warehouse, delivery, LoadOptions(stop_after="staging_events"))
    write_delivery(tmp_path, LATER_EVENTS)
    staging.stage_log_months(warehouse, delivery.log_folder, LOG_PATHS, 2, "2018/11")
    assert warehouse.read(STAGING_EVENTS).count() == 2
    assert warehouse.read(rejects_of(STAGING_EVENTS)).count() == 0


def test_reset_after_compaction_deletes_all_data_files(warehouse, tmp_path):
    etl.rebuild(warehouse, write_delivery(tmp_path, [*EVENTS, '{"cut']))
    maintenance.compact_songplays(warehouse)
    assert etl.reset(warehouse) == []
    assert not list(Path(str(warehouse.root).removeprefix("file:")).rglob("*.parquet"))


def test_load_replaces_placeholder_song_and_artist(spark, warehouse, tmp_path):
    orphan_play = (0, datetime(2018, 1, 1), "2", "free", "SO4", "AR2")
    warehouse.append(SONGPLAYS, frame(spark, SONGPLAYS, [orphan_play]))
    maintenance.restore_missing_parents(
        warehouse, *map(warehouse.read, WAREHOUSE_TABLES[:2])
    )
    assert_rows_equal(warehouse.read(SONGS), [("SO4", None, None, None, None)])

    etl.load_delivery(warehouse, write_delivery(tmp_path))
    assert counts(warehouse) == [11, 7, 5, 6, 4, 9 + 1, 5 + 1]
    expected_song = ("SO4", "Delta", "AR2", 1999, 100.0)
    assert_rows_equal(warehouse.read(SONGS).filter("song_id = 'SO4'"), [expected_song])
    assert_rows_equal(
        warehouse.read(ARTISTS).filter("artist_id = 'AR2'").select("name"),
        [("Cy",)] * 2,
    )
