"""Diagnostic reports on events that exact matching leaves unmatched or ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import utc_day
from playmart.functions.listening import listeners
from playmart.matching.exact import (
    FEW_NAMES,
    SONG_KEY,
    get_artist_names,
    build_song_catalog,
    join_artist_names,
    with_song_key,
)
from playmart.operators.enrichment import enrich
from playmart.operators.joins import lookup_join, repartition_for_fanout
from playmart.operators.ranking import first_per_group
from playmart.storage.scratch import materialize


def count_daily_matches(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count total, song, matched and ambiguous events, and total and matched users, per UTC day."""
    song_counts = (
        build_song_catalog(songs, artists, events)
        .groupBy(*SONG_KEY)
        .agg(F.count_distinct("song_id").alias("songs"))
    )
    count_exprs = {
        "events": F.count("*"),
        "song_events": F.count("song"),
        "matched_events": F.count("songs"),
        "ambiguous_events": F.count_if(F.col("songs") > 1),
    }
    daily_user_counts = (
        enrich(with_song_key(events), song_counts, SONG_KEY)
        .groupBy(utc_day("ts").alias("day"), "user_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return daily_user_counts.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("user_id").alias("users"),
        F.count_if(F.isnotnull("user_id") & (F.col("matched_events") > 0)).alias(
            "matched_users"
        ),
    )


def find_unmatched_songs(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return played songs with no catalog match, each with the first failed check as its reason."""
    plays = with_song_key(events.filter(F.isnotnull("song")))
    names = get_artist_names(artists)
    recordings = songs.select("artist_id", "title", "duration").distinct()
    catalog = join_artist_names(recordings, names, plays, ["title", "duration"])
    unmatched = materialize(
        enrich(plays, catalog.select(SONG_KEY).distinct(), SONG_KEY, "left_anti")
        .groupBy("artist_name", "song", "length")
        .agg(F.count("*").alias("events"), listeners().alias("users"))
    )

    flagged = with_song_key(unmatched)
    for flag, lookup, join_keys in (
        (
            "has_title",
            _find_known_titles(flagged, songs, names),
            ["artist_name", "title"],
        ),
        ("has_artist", names, ["artist_name"]),
    ):
        flagged = lookup_join(
            flagged,
            lookup.select(*join_keys, F.lit(True).alias(flag)).distinct(),
            join_keys,
        )
    reason = (
        F.when(F.isnull("artist_name") | F.isnull("length"), "incomplete")
        .when(F.isnull("has_artist"), "unknown_artist")
        .when(F.isnull("has_title"), "unknown_title")
        .otherwise("other_duration")
    )
    return flagged.select(*unmatched.columns, reason.alias("reason"))


def _find_known_titles(
    probes: DataFrame, songs: DataFrame, names: DataFrame
) -> DataFrame:
    """Return catalog ``(artist_name, title)`` pairs, including at least those that match ``probes``.

    Artists with few names have their titles joined to every name. High-fanout artists are looked up
    by the probe's artist name, then filtered by title. Title alone is never used as a join key.
    """
    titles = songs.select("artist_id", "title").distinct()
    hot_artists = (
        names.groupBy("artist_id")
        .count()
        .filter(F.col("count") > FEW_NAMES)
        .drop("count")
    )
    expanded = lookup_join(
        titles,
        lookup_join(names, hot_artists, "artist_id", "left_anti"),
        "artist_id",
        "inner",
    )
    hot_artist_names = lookup_join(names, hot_artists, "artist_id", "left_semi")
    probe_keys = probes.select("artist_name", "title").distinct()
    candidates = lookup_join(probe_keys, hot_artist_names, "artist_name", "inner")
    return expanded.unionByName(
        lookup_join(candidates, titles, ["artist_id", "title"], "left_semi")
    )


def find_ambiguous_song_keys(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the song keys shared by multiple song ids, with the event count for each."""
    ambiguous = materialize(
        find_songs_sharing_keys(songs, artists)
        .groupBy(*SONG_KEY)
        .agg(F.sort_array(F.collect_set("song_id")).alias("song_ids"))
        .filter(F.size("song_ids") > 1)
    )
    join_keys = ["title", "duration"]
    candidate_events = enrich(
        with_song_key(events),
        ambiguous.select(join_keys).distinct(),
        join_keys,
        "inner",
    )
    return lookup_join(
        ambiguous, candidate_events.groupBy(*SONG_KEY).count(), SONG_KEY
    ).select(
        *SONG_KEY,
        F.size("song_ids").cast("bigint").alias("song_count"),
        "song_ids",
        F.coalesce("count", F.lit(0)).alias("events"),
    )


def find_songs_sharing_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return song key and ``song_id`` pairs, covering at least every key shared by multiple ids.

    A shared key needs two songs, so one song per title and duration can skip name expansion. To limit
    fanout, the song whose artist has the most names is only checked against the other songs' keys.
    """
    blocking_keys = ["title", "duration"]
    names = get_artist_names(artists)
    name_counts = names.groupBy("artist_id").agg(F.count("*").alias("names"))
    recordings = songs.select("song_id", "artist_id", *blocking_keys).distinct()
    shared_keys = (
        recordings.groupBy(*blocking_keys).count().filter("count > 1").drop("count")
    )
    candidate_songs = materialize(
        lookup_join(
            lookup_join(recordings, shared_keys, blocking_keys, "left_semi"),
            name_counts,
            "artist_id",
            "inner",
        )
    )
    max_fanout_songs = first_per_group(
        candidate_songs, blocking_keys, [F.desc("names"), "artist_id", "song_id"]
    )
    other_songs = lookup_join(
        candidate_songs, max_fanout_songs, recordings.columns, "left_anti"
    )
    expanded = _expand_artist_names(
        other_songs, lookup_join(names, name_counts, "artist_id")
    )
    candidate_matches = lookup_join(
        expanded.select(SONG_KEY).distinct(), max_fanout_songs, blocking_keys, "inner"
    )
    verified_matches = lookup_join(
        candidate_matches, names, ["artist_id", "artist_name"], "left_semi"
    )
    return expanded.select(*SONG_KEY, "song_id").union(
        verified_matches.select(*SONG_KEY, "song_id")
    )


def _expand_artist_names(songs: DataFrame, names: DataFrame) -> DataFrame:
    """Join each song to all of its artist's ``names``, salting the join to limit fanout per key."""
    num_buckets = F.ceil(F.col("names") / FEW_NAMES)
    salted_names = names.withColumn(
        "block", F.pmod(F.xxhash64("artist_name"), num_buckets)
    ).drop("names")
    replicated_songs = songs.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    join_keys = ["artist_id", "block"]
    return repartition_for_fanout(replicated_songs, *join_keys).join(
        salted_names, join_keys
    )
