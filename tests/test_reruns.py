"""Verify that loads and rewrites are idempotent and leave existing rows unchanged."""

import pytest

from playmart.plans import dimensions, facts, maintenance, profiles
from playmart.quality.star import find_missing_parents
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.tables import Tables
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.mark.parametrize(
    ("load", "staged", "table"),
    [
        (dimensions.load_users, STAGING_EVENTS, USERS),
        (dimensions.load_songs, STAGING_SONGS, SONGS),
        (dimensions.load_artists, STAGING_SONGS, ARTISTS),
        (dimensions.load_time, STAGING_EVENTS, TIME),
    ],
    ids=["users", "songs", "artists", "time"],
)
def test_dimension_load_is_idempotent(tables, load, staged, table):
    warehouse = tables.working_copy(table)
    appended_rows = collect_sorted_rows(load(warehouse, tables.read(staged)))
    assert appended_rows
    assert_rows_equal(load(warehouse, tables.read(staged)), [])
    assert_rows_equal(
        warehouse.read(table), collect_sorted_rows(tables.read(table)) + appended_rows
    )


def test_incremental_songplay_load_is_idempotent(tables):
    warehouse = tables.working_copy(SONGPLAYS)
    inputs = (warehouse, tables.events, tables.songs, tables.artists)
    appended_rows = collect_sorted_rows(facts.load_songplays(*inputs, skip_stored=True))
    assert appended_rows
    assert_rows_equal(facts.load_songplays(*inputs, skip_stored=True), [])
    assert_rows_equal(
        warehouse.read(SONGPLAYS), collect_sorted_rows(tables.plays) + appended_rows
    )


def test_user_upsert_is_idempotent(tables):
    warehouse = tables.working_copy(USERS)
    merged_rows = collect_sorted_rows(
        profiles.upsert_users(warehouse, tables.events).drop("action")
    )
    assert_rows_equal(warehouse.read(USERS), merged_rows)
    rerun_df = profiles.upsert_users(warehouse, tables.events)
    assert_rows_equal(rerun_df, [(*profile, "unchanged") for profile in merged_rows])


def test_restoring_parents_leaves_only_oversized_keys_orphaned(tables):
    warehouse = tables.working_copy(*STAR_TABLES)
    inputs = (warehouse, tables.events, tables.staged_songs)
    assert not maintenance.restore_missing_parents(*inputs).isEmpty()
    assert_rows_equal(maintenance.restore_missing_parents(*inputs), [])
    orphans_df = find_missing_parents(
        tables.plays, {table: warehouse.read(table) for table in DIMENSIONS}
    )
    assert_rows_equal(orphans_df.filter("octet_length(missing_value) <= 18"), [])


def test_compaction_is_idempotent(tables):
    warehouse = tables.working_copy(SONGPLAYS)
    deduplicated_rows = collect_sorted_rows(maintenance.compact_songplays(warehouse))
    assert len(deduplicated_rows) < tables.plays.count()
    assert_rows_equal(maintenance.compact_songplays(warehouse), deduplicated_rows)
