"""Exact matching of events to songs.

An event identifies a song by artist name, title and length. It matches a catalog song with the same
title and duration if the artist name equals any of that artist's names. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.enrichment import enrich
from playmart.operators.joins import lookup_join, prefilter_by_batch_keys

SONG_KEY = ["artist_name", "title", "duration"]

# Fanout threshold: artists with at most this many names have their songs joined to every name.
FEW_NAMES = 32


def with_song_key(events: DataFrame) -> DataFrame:
    """Add ``title`` and ``duration`` columns to events, matching the catalog schema."""
    return events.withColumns(
        {"title": F.col("song"), "duration": F.col("length").cast("double")}
    )


def get_artist_names(artists: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(artist_id, artist_name)`` pairs."""
    return (
        artists.select("artist_id", F.col("name").alias("artist_name"))
        .dropna()
        .distinct()
    )


def join_artist_names(
    songs: DataFrame, names: DataFrame, probes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join songs to their artists' names, returning at least the rows that match ``probes``.

    Both ``songs`` and ``probes`` have the ``on`` columns, and ``probes`` also has ``artist_name``.
    A catch-all artist can have as many names as songs, so joining every song to every name would
    be quadratic. For these hot artists, songs are joined using ``on`` first, then filtered by name.
    """
    hot_artists = (
        names.groupBy("artist_id")
        .count()
        .filter(F.col("count") > FEW_NAMES)
        .drop("count")
    )
    if hot_artists.isEmpty():
        return lookup_join(songs, names, "artist_id", "inner")
    expanded = lookup_join(
        songs,
        lookup_join(names, hot_artists, "artist_id", "left_anti"),
        "artist_id",
        "inner",
    )
    hot_artist_names = lookup_join(names, hot_artists, "artist_id", "left_semi")
    probe_keys = lookup_join(
        probes.select("artist_name", *on).distinct(),
        hot_artist_names.select("artist_name").distinct(),
        "artist_name",
        "left_semi",
    )
    candidates = lookup_join(
        probe_keys,
        lookup_join(songs, hot_artists, "artist_id", "left_semi"),
        on,
        "inner",
    )
    return expanded.unionByName(
        lookup_join(
            candidates, hot_artist_names, ["artist_id", "artist_name"], "left_semi"
        )
    )


def build_song_catalog(
    songs: DataFrame, artists: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the distinct ``song_id`` and ``artist_id`` for every song key that events can match."""
    recordings = songs.select("song_id", "artist_id", "title", "duration").distinct()
    catalog = join_artist_names(
        recordings,
        get_artist_names(artists),
        with_song_key(events),
        ["title", "duration"],
    )
    return catalog.select(*SONG_KEY, "song_id", "artist_id").distinct()


def prune_dimensions(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter songs and artists for a small event batch, keeping every row that could match."""
    batch_size = events.count()
    return (
        prefilter_by_batch_keys(
            songs, with_song_key(events), batch_size, ["title", "duration"]
        ),
        prefilter_by_batch_keys(
            artists,
            events.withColumnRenamed("artist_name", "name"),
            batch_size,
            ["name"],
        ),
    )


def matched_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per event and matching song, with ``song_id`` and ``artist_id``."""
    return enrich(with_song_key(events), catalog, SONG_KEY, "inner").drop(
        "title", "duration"
    )
