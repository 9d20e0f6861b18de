"""Catalog matching jobs over the tables of ``source``, a database or a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artists, diagnosis, tolerant
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse


def reconcile_daily_matches(spark: SparkSession, source: str) -> DataFrame:
    """Count staged events and users per day, and how many of them match a catalog song."""
    tables = Tables(spark, source)
    return diagnosis.count_daily_matches(tables.events, tables.songs, tables.artists)


def unmatched_song_reasons(spark: SparkSession, source: str) -> DataFrame:
    """List the played songs that the fact load drops, with reasons, to guide catalog fixes."""
    tables = Tables(spark, source)
    return diagnosis.find_unmatched_songs(tables.events, tables.songs, tables.artists)


def ambiguous_catalog_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the (artist, title, duration) keys that fan one event out into multiple plays."""
    tables = Tables(spark, source)
    return diagnosis.find_ambiguous_song_keys(
        tables.events, tables.songs, tables.artists
    )


def tolerant_song_match(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match each played song to one catalog song, allowing small spelling and length errors."""
    tables = Tables(spark, source)
    return tolerant.find_fuzzy_matches(tables.events, tables.songs, tables.artists)


def merge_artist_records(spark: SparkSession, source: str) -> DataFrame:
    """Save one record per artist id, using the most frequent stored and staged values."""
    tables = Tables(spark, source)
    records = artists.union_artist_records(tables.artists, tables.staged_songs)
    return Warehouse.scratch(spark).save(
        "merged_artists", artists.merged_artists(records)
    )


def artist_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group artist ids connected by shared names to find duplicate artists."""
    tables = Tables(spark, source)
    return artists.resolve_artist_identities(
        artists.union_artist_records(tables.artists, tables.staged_songs)
    )
