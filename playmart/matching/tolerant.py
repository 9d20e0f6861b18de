"""Fuzzy song matching that tolerates case, spacing, Unicode form, a typo or a small length error.

Blocking avoids all-pairs title comparison, even within one artist. Each catalog title is split into
segments. A single edit affects only one segment, so titles within edit distance 1 are identical once
that segment is removed. Candidates are joined on the remaining title, the artist name and a duration
bucket, which produces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_unicode
from playmart.matching.exact import get_artist_names, join_artist_names
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import first_per_group

PLAYED_SONG_KEY = ["played_artist", "song", "length"]

_NUM_SEGMENTS = 3


def find_fuzzy_matches(
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    tolerance_seconds: float = 2.0,
) -> DataFrame:
    """Return the best catalog match for each distinct artist name, song and length in ``events``.

    Names and titles are NFC-normalized, lowercased and trimmed. A candidate has the same artist
    name, a title within edit distance 1 and a duration within ``tolerance_seconds``. Candidates are
    ranked by edit distance, then duration difference, then song id, all ascending.
    """
    bucket_width = 4 * tolerance_seconds + 1
    played_songs = (
        events.dropna(subset=["artist_name", "song", "length"])
        .groupBy(F.col("artist_name").alias("played_artist"), "song", "length")
        .agg(F.count("*").alias("events"))
        .withColumns(
            {
                "artist_name": normalize_unicode("played_artist"),
                "played_title": normalize_unicode("song"),
            }
        )
    )
    title_lengths = [F.length("played_title") + delta for delta in (-1, 0, 1)]
    probes = played_songs.withColumn(
        "band", _duration_bucket(F.col("length").cast("double"), bucket_width)
    ).withColumn(
        "remainder", F.explode(_segment_deletion_hashes("played_title", title_lengths))
    )

    duration_bounds = [
        F.col("duration") - tolerance_seconds,
        F.col("duration") + tolerance_seconds,
    ]
    recordings = (
        songs.dropna(subset=["artist_id", "title", "duration"])
        .groupBy("artist_id", "title", "duration")
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("title", normalize_unicode("title"))
        .withColumn(
            "remainder",
            F.explode(_segment_deletion_hashes("title", [F.length("title")])),
        )
        .withColumn(
            "band",
            F.explode(
                F.array_distinct(
                    F.array(
                        *(_duration_bucket(x, bucket_width) for x in duration_bounds)
                    )
                )
            ),
        )
    )
    names = get_artist_names(artists.withColumn("name", normalize_unicode("name")))
    catalog = join_artist_names(recordings, names, probes, ["remainder", "band"])

    candidates = (
        lookup_join(probes, catalog, ["artist_name", "remainder", "band"], "inner")
        .select(
            *PLAYED_SONG_KEY,
            "song_id",
            F.levenshtein("played_title", "title", 1).alias("title_edits"),
            F.abs(F.col("duration") - F.col("length").cast("double")).alias(
                "seconds_off"
            ),
            "events",
        )
        .filter(
            (F.col("title_edits") >= 0) & (F.col("seconds_off") <= tolerance_seconds)
        )
    )
    best_matches = first_per_group(
        candidates, PLAYED_SONG_KEY, ["title_edits", "seconds_off", "song_id"]
    )
    return best_matches.withColumnRenamed("played_artist", "artist_name")


def _duration_bucket(seconds: Column, width: float) -> Column:
    return F.rint(seconds / width) + 0.0


def _segment_deletion_hashes(title_col: str, title_lengths: list[Column]) -> Column:
    """Hash the title with each segment removed in turn, for each possible catalog title length."""
    hashes = []
    for length in title_lengths:
        boundaries = [
            F.floor(length * index / _NUM_SEGMENTS).cast("int")
            for index in range(_NUM_SEGMENTS + 1)
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            hashes.append(
                F.xxhash64(
                    length, F.left(title_col, start), F.right(title_col, length - end)
                )
            )
    return F.array_distinct(F.array(*hashes))
