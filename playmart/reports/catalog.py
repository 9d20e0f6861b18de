"""Reports on the distribution of listening across the catalog's artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import month_start
from playmart.functions.listening import listeners, count_plays
from playmart.matching.artists import has_valid_coordinates
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import first_per_group
from playmart.operators.sequences import with_running_total


def listening_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's share and cumulative share of monthly listening time, largest first.

    Each play contributes its song's maximum valid duration, or zero if there is none.
    """
    is_valid = (F.col("duration") > 0) & (F.col("duration") < float("inf"))
    durations = (
        songs.filter(is_valid)
        .groupBy("song_id")
        .agg(F.max("duration").alias("duration"))
    )
    counts = count_plays(
        plays, month_start("start_time").alias("month"), "artist_id", "song_id"
    )
    artist_totals = (
        lookup_join(counts, durations, "song_id")
        .groupBy("month", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(F.col("plays") * F.coalesce("duration", F.lit(0.0))).alias("seconds"),
        )
    )
    running_totals = with_running_total(
        artist_totals, ["month"], [F.desc("seconds"), "artist_id"], F.col("seconds")
    )
    return running_totals.select(
        *artist_totals.columns,
        F.try_divide("seconds", "group_total").alias("share"),
        F.try_divide("running_total", "group_total").alias("cumulative_share"),
    )


def catalog_coverage(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count played songs, unplayed songs and total plays for each artist in the song dimension."""
    catalog = (
        songs.select("artist_id", "song_id").dropna(subset=["artist_id"]).distinct()
    )
    song_stats = plays.groupBy("song_id").agg(
        F.count("*").alias("song_plays"), F.max("start_time").alias("last_played")
    )
    return (
        lookup_join(catalog, song_stats, "song_id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("songs"),
            F.count("song_plays").alias("played_songs"),
            F.count_if(F.isnull("song_plays")).alias("unplayed_songs"),
            F.coalesce(F.sum("song_plays"), F.lit(0)).alias("plays"),
            F.max("last_played").alias("last_played"),
        )
    )


def plays_by_origin(
    plays: DataFrame, artists: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count plays, artists and listeners by artist location grid cell (null if unknown).

    If an artist has multiple locations, the northernmost is used, with ties going to the easternmost.
    """

    def snap_to_grid(coordinate_col: str) -> Column:
        lower_bound = F.floor(F.col(coordinate_col) / cell_degrees) * cell_degrees
        return lower_bound.cast("int").alias(f"cell_{coordinate_col}")

    locations = first_per_group(
        artists.filter(has_valid_coordinates()),
        ["artist_id"],
        [F.desc("latitude"), F.desc("longitude")],
    )
    grid_cells = locations.select(
        "artist_id", snap_to_grid("latitude"), snap_to_grid("longitude")
    )
    return (
        lookup_join(count_plays(plays, "artist_id", "user_id"), grid_cells, "artist_id")
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("artist_id").alias("artists"),
            listeners().alias("listeners"),
        )
    )
