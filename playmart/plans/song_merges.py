"""Merge duplicate song ids for the same recording, so each event matches at most one song."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.matching.diagnosis import find_songs_sharing_keys
from playmart.matching.exact import SONG_KEY
from playmart.operators.components import connected_components
from playmart.operators.enrichment import enrich
from playmart.operators.joins import lookup_join, find_new_rows
from playmart.schemas import (
    ARTISTS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    TEXT,
    Table,
    schema_of,
)
from playmart.storage import layout
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

MERGED_SONGS = Table(
    "merged_songs", schema_of(song_id=TEXT, survivor_id=TEXT, survivor_artist_id=TEXT)
)


def find_song_merges(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Map each duplicate ``song_id`` to its surviving song id and artist id.

    Ids that share a match key are connected. The smallest id in each connected component survives.
    """
    duplicates = materialize(find_songs_sharing_keys(songs, artists))
    min_ids = duplicates.groupBy(*SONG_KEY).agg(F.min("song_id").alias("first"))
    edges = lookup_join(duplicates, min_ids, SONG_KEY, "inner").select(
        "song_id", "first"
    )
    song_artists = (
        songs.groupBy("song_id").agg(F.min("artist_id")).toDF(*MERGED_SONGS.columns[1:])
    )
    merges = connected_components(edges).toDF("song_id", "survivor_id")
    return lookup_join(merges, song_artists, "survivor_id").select(MERGED_SONGS.columns)


def merge_duplicate_songs(warehouse: Warehouse) -> DataFrame:
    """Apply ``find_song_merges`` to plays and songs, and record the merges in ``merged_songs``.

    The remapped plays are deduplicated, keeping the smallest id. Returns the new fact table, with
    ``merged_rows`` counting the source rows for each play. The song dimension is updated last, so
    a retry after an interruption finds the same merges.
    """
    songs = warehouse.read(SONGS)
    merges = materialize(find_song_merges(songs, warehouse.read(ARTISTS)))
    warehouse.append(MERGED_SONGS, find_new_rows(merges, warehouse.read(MERGED_SONGS)))
    new_artist_id = F.when(F.isnotnull("survivor_id"), F.col("survivor_artist_id"))
    remapped = enrich(warehouse.read(SONGPLAYS), merges, ["song_id"]).withColumns(
        {
            "song_id": F.coalesce("survivor_id", "song_id"),
            "artist_id": new_artist_id.otherwise(F.col("artist_id")),
        }
    )
    merged = materialize(
        remapped.groupBy(*PLAY_COLUMNS)
        .agg(
            F.min("songplay_id").alias("songplay_id"), F.count("*").alias("merged_rows")
        )
        .select(*SONGPLAYS.columns, "merged_rows")
    )
    layout.write_by_day(warehouse, SONGPLAYS, merged)
    warehouse.replace(
        SONGS, lookup_join(songs, merges.select("song_id"), "song_id", "left_anti")
    )
    return merged
