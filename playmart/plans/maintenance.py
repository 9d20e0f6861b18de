"""Star schema maintenance and denormalization for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import calendar_fields
from playmart.functions.listening import count_plays
from playmart.functions.text import key_to_string
from playmart.operators.constraints import first_violation
from playmart.operators.enrichment import star_join
from playmart.operators.joins import lookup_join, union_by_name, find_new_rows
from playmart.operators.ranking import first_per_group
from playmart.plans import dimensions
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.storage import layout
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

# Columns each dimension adds to the denormalized table, as {source name: output name}.
FLAT_COLUMNS = {
    USERS: {"first_name": "first_name", "last_name": "last_name", "gender": "gender"},
    SONGS: {"title": "title", "year": "release_year", "duration": "duration"},
    ARTISTS: {"name": "artist_name", "location": "artist_location"},
    TIME: {name: name for name in TIME.columns if name != TIME.key},
}


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the smallest ``songplay_id`` for each."""
    deduplicated = plays.groupBy(*PLAY_COLUMNS).agg(
        F.min("songplay_id").alias("songplay_id")
    )
    return deduplicated.select(SONGPLAYS.columns)


def compact_songplays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table and rewrite it by day. The table is unchanged on failure."""
    return layout.write_by_day(
        warehouse, SONGPLAYS, deduplicate_plays(warehouse.read(SONGPLAYS))
    )


def restore_missing_parents(
    warehouse: Warehouse, events: DataFrame, staged_songs: DataFrame
) -> DataFrame:
    """Append a dimension row for every orphaned foreign key in the fact table.

    Time rows are derived from the timestamp. Users, songs and artists come from valid staged rows
    where available. Otherwise a key-only placeholder is inserted until a later load supplies the
    real rows. Returns one row per restored key, with ``rows_added`` and a ``described`` flag that
    is false for placeholders.
    """
    plays = warehouse.read(SONGPLAYS)
    staged = {
        USERS: dimensions.build_users(events),
        SONGS: dimensions.build_songs(staged_songs),
        ARTISTS: dimensions.build_artists(staged_songs),
    }

    def restore_missing_keys(table: Table) -> DataFrame:
        missing = materialize(
            find_new_rows(plays.select(table.key), warehouse.read(table))
        )
        has_attributes = dimensions.has_attributes(table)
        if table in staged:
            valid = staged[table].filter(first_violation(table).isNull())
            rows = lookup_join(
                missing, lookup_join(valid, missing, table.key, "left_semi"), table.key
            )
            rows = materialize(rows)
            warehouse.append(
                dimensions.placeholder_table(table), rows.filter(~has_attributes)
            )
        else:
            rows = missing.withColumns(calendar_fields(table.key))
        return (
            warehouse.append(table, rows)
            .groupBy(
                F.lit(table.name).alias("table_name"),
                key_to_string(table.schema[table.key]).alias("key_value"),
            )
            .agg(
                F.count("*").alias("rows_added"),
                F.max(has_attributes).alias("described"),
            )
        )

    return union_by_name(
        run_concurrently(warehouse.spark, restore_missing_keys, DIMENSIONS)
    )


def bucket_dimensions(warehouse: Warehouse, num_buckets: int) -> None:
    """Bucket the four dimensions by key. Subsequent loads preserve the bucketing."""

    def bucket_dimension(table: Table) -> None:
        layout.write_bucketed(warehouse, table, warehouse.read(table), num_buckets)

    run_concurrently(warehouse.spark, bucket_dimension, DIMENSIONS)


def count_plays_per_key(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``bucket``, ``row_count`` and ``plays`` for each key of a bucketed dimension.

    The dimension is aggregated and joined on its existing buckets, so only play counts shuffle.
    """
    num_buckets = warehouse.buckets(table)
    if not num_buckets:
        raise ValueError(f"{table.name} has not been clustered")
    bucket = F.pmod(F.hash(table.key), F.lit(num_buckets))
    dimension = warehouse.spark.table(warehouse.short_name_of(table))
    keys = dimension.groupBy(table.key).agg(
        bucket.alias("bucket"), F.count("*").alias("row_count")
    )
    play_counts = count_plays(warehouse.read(SONGPLAYS), table.key).repartition(
        num_buckets, table.key
    )
    return keys.join(play_counts, table.key, "left").fillna({"plays": 0})


def deduplicate_by_key(dimension: DataFrame, table: Table) -> DataFrame:
    """Keep the first row per key, sorting by the non-key columns in schema order, nulls last."""
    order = [F.asc_nulls_last(name) for name in table.columns if name != table.key]
    return first_per_group(dimension, [table.key], order)


def denormalize_plays(
    plays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Left join plays to the four deduplicated dimensions, returning exactly one row per play."""

    def prepare_dimension(dimension: DataFrame, table: Table) -> DataFrame:
        renamed = [
            F.col(name).alias(alias) for name, alias in FLAT_COLUMNS[table].items()
        ]
        return deduplicate_by_key(dimension, table).select(table.key, *renamed)

    # Join the narrow dimensions first, because their columns are included in every later shuffle.
    dimension_dfs = {TIME: time, USERS: users, ARTISTS: artists, SONGS: songs}
    lookups = {
        table.key: prepare_dimension(df, table) for table, df in dimension_dfs.items()
    }
    denormalized = star_join(plays, lookups, spread_by=SONGPLAYS.key)
    dimension_columns = [
        name for names in FLAT_COLUMNS.values() for name in names.values()
    ]
    return denormalized.select(*SONGPLAYS.columns, *dimension_columns)
