"""Data quality checks on the tables in ``source``, a database or a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import union_with_labels, union_by_name
from playmart.plans import dimensions
from playmart.quality import deliveries, reconciliation, staged, star
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    LOG_PATHS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.json_paths import paths_by_name
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate primary keys in the five star schema tables."""
    tables = Tables(spark, source)
    return union_by_name(
        run_concurrently(
            spark,
            lambda t: star.find_duplicate_primary_keys(t, tables.read(t)),
            STAR_TABLES,
        )
    )


def audit_play_uniqueness(spark: SparkSession, source: str) -> DataFrame:
    """Find timestamps at which a user has more than one play."""
    return star.find_simultaneous_plays(Tables(spark, source).plays)


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find plays whose time, user, song or artist key is missing from its dimension."""
    tables = Tables(spark, source)
    return star.find_missing_parents(
        tables.plays, {table: tables.read(table) for table in DIMENSIONS}
    )


def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in the staging columns that map to required star schema columns."""
    tables = Tables(spark, source)
    checks = {
        table.name: staged.count_nulls(tables.read(table), columns)
        for table, columns in staged.DOWNSTREAM_REQUIRED_COLUMNS.items()
    }
    return union_with_labels("table_name", checks)


def check_text_widths(spark: SparkSession, source: str) -> DataFrame:
    """Count staged strings that exceed the width of their target star schema column."""
    tables = Tables(spark, source)
    checks = {
        table.name: staged.count_width_violations(tables.read(table), widths)
        for table, widths in staged.DOWNSTREAM_WIDTH_LIMITS.items()
    }
    return union_with_labels("table_name", checks)


def profile_staging_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile each staging column for missing values, cardinality and most frequent value."""
    tables = Tables(spark, source)
    profiles = {
        table.name: staged.profile_columns(tables.read(table))
        for table in (STAGING_EVENTS, STAGING_SONGS)
    }
    return union_with_labels("table_name", profiles)


def session_item_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find sessions with missing or duplicate log records."""
    return staged.find_item_gaps(Tables(spark, source).events)


def account_staged_events(spark: SparkSession, source: str) -> DataFrame:
    """Count staged events by fact load outcome, so that every event is accounted for."""
    tables = Tables(spark, source)
    return reconciliation.count_event_outcomes(
        tables.events, tables.songs, tables.artists, tables.plays
    )


def audit_stale_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Find staged changes to existing users, songs and artists that loads do not apply."""
    tables = Tables(spark, source)
    staged_dimensions = {
        USERS: dimensions.build_users(tables.events),
        SONGS: dimensions.build_songs(tables.staged_songs),
        ARTISTS: dimensions.build_artists(tables.staged_songs),
    }
    changes = {
        table.name: reconciliation.find_unapplied_changes(
            table, staged_df, tables.read(table)
        )
        for table, staged_df in staged_dimensions.items()
    }
    return union_with_labels("table_name", changes)


def audit_distribution_keys(spark: SparkSession, source: str) -> DataFrame:
    """Compare fact table skew across 64 buckets for each candidate distribution key."""
    candidates = [SONGPLAYS.key, *(table.key for table in DIMENSIONS), "session_id"]
    return star.measure_bucket_skew(Tables(spark, source).plays, candidates)


def check_daily_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Flag days with anomalous event volumes, such as from a missing or duplicated file."""
    return staged.daily_volumes(Tables(spark, source).events)


def rejected_json_records(spark: SparkSession, source: str) -> DataFrame:
    """Save every log line and song file rejected by staging, so that it can be repaired."""
    tables = Tables(spark, source)
    event_schema = STAGING_EVENTS.schema
    song_schema = STAGING_SONGS.schema
    rejects = {
        "log": deliveries.rejected_records(
            tables.log_records, event_schema, tables.log_paths()
        ),
        "song": deliveries.rejected_records(
            tables.song_records, song_schema, paths_by_name(song_schema)
        ),
    }
    return Warehouse.scratch(spark).save(
        "rejected_records", union_with_labels("source", rejects)
    )


def json_key_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile source JSON keys to detect schema drift: new, miscased or missing keys."""
    tables = Tables(spark, source)
    key = F.col("json_key")
    in_path_list = F.format_string("$['%s']", key).isin(
        tables.read(LOG_PATHS).select("json_path")
    )
    profiles = {
        "log": deliveries.profile_json_keys(tables.log_records, in_path_list),
        "song": deliveries.profile_json_keys(
            tables.song_records, key.isin(STAGING_SONGS.columns)
        ),
    }
    return union_with_labels("source", profiles)


def late_log_records(spark: SparkSession, source: str) -> DataFrame:
    """Measure the delay in days between an event and the arrival of its log record."""
    tables = Tables(spark, source)
    return deliveries.compute_arrival_delays(tables.log_records, tables.log_paths())
