"""Build and load the four dimension tables.

Loads are insert-only: existing keys are never updated from staged rows. No cleansing is applied, so
a key with conflicting staged rows gets one row per variant. The only rows ever replaced are
placeholders, which repairs insert for keys that have no dimension record yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.instants import calendar_fields, instant, utc_day
from playmart.matching.artists import extract_staged_artists
from playmart.operators.constraints import first_violation
from playmart.operators.day_spans import DaySpans
from playmart.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    filter_new_keys,
    filter_not_in,
    find_new_rows,
)
from playmart.operators.ranking import get_latest_distinct_rows
from playmart.schemas import ARTISTS, SONGS, TIME, USERS, Table
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def build_users(events: DataFrame) -> DataFrame:
    """Return each user's name, gender and level from their latest event of any type, keeping ties."""
    return get_latest_distinct_rows(
        events.select(*USERS.columns, "ts"), "user_id", "ts"
    ).drop("ts")


def build_songs(staged_songs: DataFrame) -> DataFrame:
    """Return the distinct song records."""
    songs = staged_songs.withColumn("duration", F.col("duration").cast("double"))
    return songs.select(SONGS.columns).distinct()


def build_artists(staged_songs: DataFrame) -> DataFrame:
    """Return one row per artist ID, name and location, with the maximum of each coordinate."""
    return (
        extract_staged_artists(staged_songs)
        .groupBy("artist_id", "name", "location")
        .agg(F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude"))
    )


def build_time(events: DataFrame) -> DataFrame:
    """Return distinct event timestamps with calendar fields. Invalid ones yield one null row."""
    return _with_calendar_fields(_select_start_times(events).distinct())


def select_strict_insert_rows(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Select the candidate rows for a strict insert, using SQL ``NOT IN`` semantics.

    A null key reaches validation, and fails it, only while the dimension is still empty.
    """
    return filter_not_in(df, warehouse.read(table), table.key)


def load_dimension(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append and return the rows with new keys. Invalid rows are quarantined."""
    if warehouse.exists(placeholder_table(table)) and not (
        load and warehouse.has_load(table, load)
    ):
        _clear_placeholders(warehouse, table, df)
    if strict:
        return warehouse.append(
            table, select_strict_insert_rows(warehouse, table, df), load, strict=True
        )
    existing = warehouse.read(table)
    if warehouse.buckets(table):
        return warehouse.append(table, df.join(existing, table.key, "left_anti"), load)
    return warehouse.append(table, filter_new_keys(df, existing, table.key), load)


def placeholder_table(table: Table) -> Table:
    """Return the table that tracks every key ever given a placeholder in this dimension."""
    return Table(f"{table.name}_placeholders", StructType([table.schema[table.key]]))


def has_attributes(table: Table) -> Column:
    """Return whether a dimension row has any non-null column besides its key."""
    return F.greatest(
        *(F.isnotnull(name) for name in table.columns if name != table.key)
    )


def _clear_placeholders(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Rewrite the dimension without the placeholders superseded by valid rows in ``df``, if any."""
    existing, key = warehouse.read(table), table.key
    tracked_keys = warehouse.read(placeholder_table(table))
    placeholder_keys = lookup_join(
        existing.filter(~has_attributes(table)).select(key),
        tracked_keys,
        key,
        "left_semi",
    )
    valid_rows = df.filter(first_violation(table).isNull() & has_attributes(table))
    superseded_keys = materialize(
        lookup_join(
            valid_rows.select(key), placeholder_keys, key, "left_semi"
        ).distinct()
    )
    if not superseded_keys.isEmpty():
        warehouse.replace(
            table, lookup_join(existing, superseded_keys, key, "left_anti")
        )


def load_users(
    warehouse: Warehouse,
    events: DataFrame,
    load: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append new users to the user dimension."""
    return load_dimension(warehouse, USERS, build_users(events), load, strict=strict)


def load_songs(
    warehouse: Warehouse,
    staged_songs: DataFrame,
    load: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append new songs to the song dimension."""
    return load_dimension(
        warehouse, SONGS, build_songs(staged_songs), load, strict=strict
    )


def load_artists(
    warehouse: Warehouse,
    staged_songs: DataFrame,
    load: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append new artists to the artist dimension."""
    return load_dimension(
        warehouse, ARTISTS, build_artists(staged_songs), load, strict=strict
    )


def load_time(
    warehouse: Warehouse,
    events: DataFrame,
    load: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append new timestamps to the time dimension."""
    if strict:
        return load_dimension(warehouse, TIME, build_time(events), load, strict=True)
    new_times = find_new_rows(
        _select_start_times(events).dropna(),
        read_stored_for_events(warehouse, TIME, events),
    )
    return warehouse.append(TIME, _with_calendar_fields(new_times), load)


def read_stored_for_events(
    warehouse: Warehouse, table: Table, events: DataFrame
) -> DataFrame:
    """Read a superset of the existing rows whose ``start_time`` matches one of the events.

    The time dimension and fact table grow with the log, so a load reads only the affected days.
    """
    days = DaySpans.of(events, utc_day("ts"))
    start_times = _select_start_times(events).dropna()
    return prefilter_by_batch_keys(
        warehouse.read_days(table, days), start_times, days.rows, ["start_time"]
    )


def _select_start_times(events: DataFrame) -> DataFrame:
    return events.select(instant("ts").alias("start_time"))


def _with_calendar_fields(start_times: DataFrame) -> DataFrame:
    return start_times.withColumns(calendar_fields("start_time"))
