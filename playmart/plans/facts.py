"""Build and load the songplays fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.instants import instant
from playmart.matching.exact import matched_events, build_song_catalog
from playmart.operators.joins import lookup_join, find_new_rows
from playmart.operators.keys import SurrogateKeyGenerator
from playmart.plans import dimensions
from playmart.schemas import ARTISTS, PLAY_COLUMNS, SONGPLAYS, SONGS
from playmart.storage.layout import repartition_by_day
from playmart.storage.warehouse import Warehouse, new_load_name


def match_events_to_songs(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return one play per event and matching song, without a surrogate key."""
    matched = matched_events(events, build_song_catalog(songs, artists, events))
    return matched.withColumn("start_time", instant("ts")).select(*PLAY_COLUMNS)


def build_songplays(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the distinct plays from events of any page type. Unmatched events are dropped."""
    return match_events_to_songs(events, songs, artists).distinct()


def load_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    load: str | None = None,
    *,
    skip_stored: bool = False,
    strict: bool = False,
    keys: SurrogateKeyGenerator | None = None,
) -> DataFrame:
    """Append and return the distinct plays with new surrogate keys. Invalid rows are quarantined.

    With ``skip_stored``, plays already in the fact table are skipped, regardless of age.
    Reusing one ``keys`` generator across loads speeds up key assignment.
    """
    if skip_stored:
        existing = dimensions.read_stored_for_events(warehouse, SONGPLAYS, events)
        plays = find_new_rows(match_events_to_songs(events, songs, artists), existing)
    else:
        plays = build_songplays(events, songs, artists)
    keys = keys or SurrogateKeyGenerator(
        SONGPLAYS.key, warehouse.read_newest_load(SONGPLAYS)
    )
    keyed_plays = keys.number(
        repartition_by_day(SONGPLAYS, plays), warehouse.read(SONGPLAYS)
    )
    return warehouse.append(SONGPLAYS, keyed_plays, load, strict=strict)


def backfill_plays(
    warehouse: Warehouse,
    events: DataFrame,
    staged_songs: DataFrame,
    load: str | None = None,
) -> DataFrame:
    """Load late-arriving songs and artists, then append and return the newly matched plays.

    Existing keys are never updated, so events only need matching against new songs and songs by
    new artists. To resume after an interruption, call again with the same ``load``.
    """
    load = load or new_load_name()
    new_songs = dimensions.load_songs(warehouse, staged_songs, load)
    new_artists = dimensions.load_artists(warehouse, staged_songs, load)
    new_artist_songs = lookup_join(
        warehouse.read(SONGS),
        new_artists.select("artist_id").distinct(),
        "artist_id",
        "left_semi",
    )
    late_songs = new_songs.unionByName(new_artist_songs)
    return load_songplays(
        warehouse, events, late_songs, warehouse.read(ARTISTS), load, skip_stored=True
    )
