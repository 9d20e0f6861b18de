"""Imputation of release years that are missing from the catalog.

An artist's songs tend to have similar release years, and typical song duration has drifted over
the decades. The estimate therefore starts at the global median year and is adjusted towards the
median of the song's duration band, then towards the artist's median. Each adjustment is weighted
by the group's sample size. Medians make the estimate robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

DURATION_BAND_SECONDS = 30

# For each feature, from coarse to fine, the song count at which a group's median gets weight 0.5.
_SHRINKAGE_PSEUDOCOUNTS = {"duration_band": 20.0, "artist_id": 0.1}


def estimate_release_years(
    songs: DataFrame, hold_out: Column | None = None
) -> DataFrame:
    """Return one row per song with its ``known_year``, if any, and an ``estimated_year``.

    Args:
        hold_out: A condition on ``song_id``. Matching songs with a known year are excluded from
            training and flagged ``held_out``, so that they can be used to measure model error.
    """
    holdout_condition = F.lit(False) if hold_out is None else hold_out
    catalog = materialize(
        songs.groupBy("song_id")
        .agg(
            F.min(F.when(F.col("year") > 0, F.col("year"))).alias("known_year"),
            F.min("artist_id").alias("artist_id"),
            F.rint(F.min("duration") / DURATION_BAND_SECONDS).alias("duration_band"),
        )
        .withColumn("held_out", F.isnotnull("known_year") & holdout_condition)
    )
    training = catalog.filter(F.isnotnull("known_year") & ~F.col("held_out"))
    global_stats = training.agg(
        F.min("known_year"), F.median("known_year"), F.max("known_year")
    ).first()
    min_year, estimate, max_year = (F.lit(year).cast("double") for year in global_stats)

    for feature, pseudocount in _SHRINKAGE_PSEUDOCOUNTS.items():
        weight = F.count("*") / (F.count("*") + pseudocount)
        group_stats = F.struct(
            weight.alias("trust"), F.median("known_year").alias("year")
        )
        stats_col = f"by_{feature}"
        catalog = lookup_join(
            catalog,
            training.groupBy(feature).agg(group_stats.alias(stats_col)),
            feature,
        )
        adjustment = F.col(stats_col)["trust"] * (F.col(stats_col)["year"] - estimate)
        estimate = estimate + F.coalesce(adjustment, F.lit(0.0))
    clamped = F.least(F.greatest(estimate, min_year), max_year)
    return catalog.select(
        "song_id", "known_year", "held_out", clamped.alias("estimated_year")
    )
