"""Reconcile staging data with the target tables to explain what a load inserts and skips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import instant
from playmart.matching.exact import SONG_KEY, build_song_catalog, with_song_key
from playmart.operators.constraints import first_violation
from playmart.operators.enrichment import enrich
from playmart.operators.joins import lookup_join, find_new_rows
from playmart.schemas import PLAY_COLUMNS, SONGPLAYS, Table

# Possible outcomes of an event in a fact load, ordered by the load stage it reaches.
_OUTCOMES = ["no_song", "unmatched", "set_aside", "stored_play", "new_play"]


def count_event_outcomes(
    events: DataFrame, songs: DataFrame, artists: DataFrame, plays: DataFrame
) -> DataFrame:
    """Count staged events by UTC day and ``outcome``. The counts sum to the staged row count.

    The outcome is no_song, unmatched, set_aside, stored_play or new_play. An event that matches
    multiple songs is counted once: as new_play if any of its plays would be inserted, otherwise as
    stored_play if any of them is valid.
    """
    enriched = enrich(
        with_song_key(events), build_song_catalog(songs, artists, events), SONG_KEY
    )
    enriched = enriched.withColumns(
        {"start_time": instant("ts"), SONGPLAYS.key: F.lit(0)}
    )
    drop_reason = (
        F.when(F.isnull("song"), "no_song")
        .when(F.isnull("song_id"), "unmatched")
        .when(F.isnotnull(first_violation(SONGPLAYS)), "set_aside")
    )
    play_key = F.struct(*PLAY_COLUMNS)
    event_key = F.struct(*SONG_KEY, play_key.dropFields("song_id", "artist_id"))
    # Only matched events keep their detail columns, so the rest are aggregated early.
    staged_counts = enriched.groupBy(
        F.to_date("start_time").alias("day"),
        F.isnull("song").alias("no_song"),
        drop_reason.alias("dropped_as"),
        F.when(F.isnotnull("song_id"), event_key).alias("event"),
        F.when(F.isnotnull("song_id"), play_key).alias("play"),
    ).count()
    existing = plays.select(
        play_key.alias("play"), F.lit("stored_play").alias("stored_as")
    ).distinct()
    row_outcome = F.coalesce("dropped_as", "stored_as", F.lit("new_play"))
    max_outcome_rank = F.max(F.array_position(F.lit(_OUTCOMES), row_outcome)).cast(
        "int"
    )
    event_outcome = F.element_at(F.lit(_OUTCOMES), max_outcome_rank).alias("outcome")
    return (
        staged_counts.join(existing, "play", "left")
        .groupBy("day", "no_song", "event")
        .agg(F.max("count").alias("events"), event_outcome)
        .groupBy("day", "outcome")
        .agg(F.sum("events").alias("events"))
    )


def find_unapplied_changes(
    table: Table, staged: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the existing keys and columns whose non-null staged value is not in the target.

    Dimension loads are insert-only, so these changes reach the star schema only through a merge.
    """
    attributes = [name for name in table.columns if name != table.key]

    def explode_attributes(df: DataFrame) -> DataFrame:
        """Return one row per non-null attribute, kept in its own column to preserve its type."""
        exploded = df.withColumn("column_name", F.explode(F.lit(attributes)))
        masked = {
            name: F.when(F.col("column_name") == name, F.col(name))
            for name in attributes
        }
        return exploded.withColumns(masked).dropna(how="all", subset=attributes)

    matched = lookup_join(
        staged, target.select(table.key).distinct(), table.key, "left_semi"
    )
    changes = find_new_rows(explode_attributes(matched), explode_attributes(target))
    return changes.select(F.col(table.key).alias("key_value"), "column_name").distinct()
