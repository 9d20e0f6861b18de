"""Dry runs of load and rewrite jobs against working copies of the tables in ``source``.

``source`` is a database or a directory of exports and is never modified. Each function returns
the job's output, as a preview of its effect on the real warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import key_to_string
from playmart.operators.joins import union_with_labels, union_by_name
from playmart.plans import (
    dimensions,
    erasure,
    etl,
    facts,
    maintenance,
    profiles,
    repairs,
    song_merges,
    staging,
    summaries,
)
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    INT,
    REPAIRED_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TEXT,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
    schema_of,
)
from playmart.session import run_concurrently
from playmart.sources.json_paths import parse_path
from playmart.sources.tables import Tables
from playmart.storage import layout
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse, new_load_name

RELEASE_SCHEMA = schema_of(
    song_id=TEXT, title=TEXT, release_title=TEXT, first_disc=INT, second_disc=INT
)
RELEASE_PATHS = (
    "$['song_id']",
    "$['title']",
    "$['release']['title']",
    "$['release']['discs'][0]",
    "$['release']['discs'][1]",
)


def reset_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Drop and recreate the seven tables, and return column metadata for the empty tables."""
    warehouse = Tables(spark, source).working_copy(*WAREHOUSE_TABLES)
    etl.reset(warehouse)
    return etl.describe_tables(warehouse, WAREHOUSE_TABLES)


def stage_logs_all_or_nothing(spark: SparkSession, source: str) -> DataFrame:
    """Stage only log files with no invalid lines, and return each file's load status."""
    tables = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    return staging.stage_clean_log_files(
        warehouse, tables.log_records, tables.log_paths()
    )


def stage_nested_json_paths(spark: SparkSession, source: str) -> DataFrame:
    """Stage the nested release fields present in some song files."""
    records = Tables(spark, source).song_records
    paths = [parse_path(path) for path in RELEASE_PATHS]
    warehouse = Warehouse.scratch(spark)
    return staging.stage_json_paths(
        warehouse, "staging_releases", records, RELEASE_SCHEMA, paths
    )


def replay_repaired_records(spark: SparkSession, source: str) -> DataFrame:
    """Stage logs and songs, replay repairs, and return the outcome of each rejected record."""
    tables = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    paths = tables.log_paths()
    staging.stage_logs(warehouse, tables.log_records, paths)
    staging.stage_songs(warehouse, tables.song_records)
    return repairs.replay_repairs(
        warehouse, tables.read(REPAIRED_RECORDS), paths
    ).select(
        *("source", "file_path", "line_no", "repairs", "outcome", "repair_id"),
        F.coalesce("user_id", "song_id").alias("record_id"),
        F.coalesce("song", "title").alias("title"),
        F.coalesce("length", "duration").alias("seconds"),
        "ts",
    )


def load_users(spark: SparkSession, source: str) -> DataFrame:
    """Append new users, using the profile from each user's latest event."""
    tables = Tables(spark, source)
    return dimensions.load_users(tables.working_copy(USERS), tables.events)


def load_songs(spark: SparkSession, source: str) -> DataFrame:
    """Append the distinct records for new songs."""
    tables = Tables(spark, source)
    return dimensions.load_songs(tables.working_copy(SONGS), tables.staged_songs)


def load_artists(spark: SparkSession, source: str) -> DataFrame:
    """Append new artists, with one row per distinct artist id, name and location."""
    tables = Tables(spark, source)
    return dimensions.load_artists(tables.working_copy(ARTISTS), tables.staged_songs)


def load_time(spark: SparkSession, source: str) -> DataFrame:
    """Append new event timestamps with their calendar fields."""
    tables = Tables(spark, source)
    return dimensions.load_time(tables.working_copy(TIME), tables.events)


def load_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Match staged events to the catalog and append all matched plays with new surrogate keys."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(SONGPLAYS)
    return facts.load_songplays(warehouse, tables.events, tables.songs, tables.artists)


def load_unseen_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Append only plays missing from the fact table, so redelivered events add no duplicates."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(SONGPLAYS)
    return facts.load_songplays(
        warehouse, tables.events, tables.songs, tables.artists, skip_stored=True
    )


def backfill_late_catalog_plays(spark: SparkSession, source: str) -> DataFrame:
    """Backfill plays for late-arriving songs and artists."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(SONGS, ARTISTS, SONGPLAYS)
    return facts.backfill_plays(warehouse, tables.events, tables.staged_songs)


def insert_all_or_nothing(spark: SparkSession, source: str) -> DataFrame:
    """Run the five star schema inserts in strict mode, and report which failed validation."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(*STAR_TABLES)
    return etl.run_strict_inserts(warehouse, tables.events, tables.staged_songs)


def upsert_users(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the latest staged profiles, and return the action taken for each user."""
    tables = Tables(spark, source)
    return profiles.upsert_users(tables.working_copy(USERS), tables.events)


def user_level_history(spark: SparkSession, source: str) -> DataFrame:
    """Write each user's free and paid periods with their validity ranges."""
    history = profiles.build_level_history(Tables(spark, source).events)
    return Warehouse.scratch(spark).save("dim_user_levels", history)


def compact_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite the fact table without duplicate plays."""
    return maintenance.compact_songplays(Tables(spark, source).working_copy(SONGPLAYS))


def restore_missing_parents(spark: SparkSession, source: str) -> DataFrame:
    """Add dimension rows for orphaned foreign keys, so inner joins do not drop plays."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(*STAR_TABLES)
    return maintenance.restore_missing_parents(
        warehouse, tables.events, tables.staged_songs
    )


def erase_cancelled_users(spark: SparkSession, source: str) -> DataFrame:
    """Erase users who cancelled their accounts, and return per-user row counts before and after."""
    tables = Tables(spark, source)
    target_tables = (STAGING_EVENTS, SONGPLAYS, USERS)
    warehouse = tables.working_copy(*target_tables)

    def count_rows_per_user(count_column: str) -> DataFrame:
        user_ids = {
            table.name: warehouse.read(table).select("user_id")
            for table in target_tables
        }
        combined = union_with_labels("table_name", user_ids)
        return combined.groupBy("table_name", "user_id").agg(
            F.count("*").alias(count_column)
        )

    counts_before = materialize(count_rows_per_user("rows_before"))
    erasure.erase_users(warehouse, erasure.find_cancelled_users(tables.events))
    return (
        union_by_name([counts_before, count_rows_per_user("rows_after")])
        .fillna(0)
        .groupBy("table_name", "user_id")
        .agg(*(F.sum(name).alias(name) for name in ("rows_before", "rows_after")))
    )


def merge_duplicate_songs(spark: SparkSession, source: str) -> DataFrame:
    """Merge song ids that refer to the same recording, and return the updated fact table."""
    warehouse = Tables(spark, source).working_copy(SONGS, ARTISTS, SONGPLAYS)
    return song_merges.merge_duplicate_songs(warehouse)


def refresh_daily_song_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate plays by day and song, load new plays, and refresh only the affected days."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(SONGPLAYS)
    summaries.refresh_daily_song_totals(warehouse)
    facts.load_songplays(
        warehouse, tables.events, tables.songs, tables.artists, skip_stored=True
    )
    totals = summaries.refresh_daily_song_totals(warehouse)
    return totals.select("day", *totals.drop("day").columns)


def wide_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Join the fact table to its four dimensions and write the denormalized result."""
    tables = Tables(spark, source)
    denormalized = maintenance.denormalize_plays(
        tables.plays, tables.users, tables.songs, tables.artists, tables.time
    )
    return Warehouse.scratch(spark).save("wide_songplays", denormalized)


def write_clustered_dimensions(
    spark: SparkSession, source: str, buckets: int = 16
) -> DataFrame:
    """Write the dimensions bucketed by key, and return each key's bucket and row count."""
    tables = Tables(spark, source)
    warehouse = Warehouse.scratch(spark)

    def bucket_dimension(table: Table) -> DataFrame:
        return layout.write_bucketed(
            warehouse, table, tables.read(table), buckets
        ).select(
            F.lit(table.name).alias("table_name"),
            key_to_string(table.schema[table.key]).alias("key_value"),
            layout.stored_bucket_id().alias("bucket"),
        )

    key_buckets = union_by_name(run_concurrently(spark, bucket_dimension, DIMENSIONS))
    return key_buckets.groupBy(*key_buckets.columns).agg(
        F.count("*").alias("row_count")
    )


def maintain_clustered_star(
    spark: SparkSession, source: str, buckets: int = 16
) -> DataFrame:
    """Bucket the dimensions by key, load the staged rows, and count plays per dimension key."""
    working_copy = Tables(spark, source).working_copy(*WAREHOUSE_TABLES)
    maintenance.bucket_dimensions(working_copy, buckets)
    load = new_load_name()
    etl.load_star_schema(working_copy, load, etl.LoadOptions(skip_stored_plays=True))
    warehouse = Warehouse(spark, working_copy.database)

    def get_key_stats(table: Table) -> DataFrame:
        new_keys = warehouse.read_loads(table, load).select(
            table.key, F.lit(True).alias("added")
        )
        stats = maintenance.count_plays_per_key(warehouse, table).join(
            new_keys.distinct(), table.key, "left"
        )
        return stats.select(
            key_to_string(table.schema[table.key]).alias("key_value"),
            "bucket",
            F.isnotnull("added").alias("is_new"),
            "row_count",
            "plays",
        )

    return union_with_labels(
        "table_name", {table.short_name: get_key_stats(table) for table in DIMENSIONS}
    )


def write_sorted_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Write plays sorted by user, song and artist, and return each play's file and row index."""
    stored = layout.write_sorted(
        Warehouse.scratch(spark), SONGPLAYS, Tables(spark, source).plays
    )
    return stored.select(
        SONGPLAYS.key,
        *SONGPLAYS.sort_key,
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("file_row"),
    )
