"""Machine learning jobs over the tables in ``source``, a database or export directory.

Each prediction job holds out part of the data and returns the ground truth alongside its
predictions, so the model can be evaluated directly from the result.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.learning import forecasts, recommendations, release_years, segments
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse


def recommend_songs(
    spark: SparkSession, source: str, cutoff: datetime = datetime(2024, 11, 18)
) -> DataFrame:
    """Recommend and save ten unplayed songs per listener, training on plays before the cutoff."""
    recommendations_df = recommendations.backtest_recommendations(
        Tables(spark, source).plays, cutoff
    )
    return Warehouse.scratch(spark).save("recommendations", recommendations_df)


def learn_similar_songs(spark: SparkSession, source: str, reach: int = 4) -> DataFrame:
    """Train and save song embeddings from play order; return each song's ten nearest neighbours.

    Training uses every play, with a context window of ``reach`` plays on either side.
    """
    vectors = recommendations.song_vectors(Tables(spark, source).plays, reach)
    return recommendations.similar_songs(
        Warehouse.scratch(spark).save("song_vectors", vectors)
    )


def predict_lapsed_users(
    spark: SparkSession, source: str, cutoff: date = date(2025, 1, 13)
) -> DataFrame:
    """Predict each user's risk of being inactive for the two weeks from the cutoff."""
    predictions = forecasts.backtest(
        Tables(spark, source).events, forecasts.LAPSE, cutoff
    )
    return predictions.toDF("user_id", "risk", "lapsed")


def predict_upgrades(
    spark: SparkSession, source: str, cutoff: date = date(2025, 1, 6)
) -> DataFrame:
    """Predict each free user's probability of upgrading in the three weeks from the cutoff."""
    predictions = forecasts.backtest(
        Tables(spark, source).events, forecasts.UPGRADE, cutoff
    )
    return predictions.toDF("user_id", "chance", "upgraded")


def listener_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster listeners into four segments by their time-of-day listening patterns."""
    return segments.segment_listeners(Tables(spark, source).plays)


def estimate_release_years(spark: SparkSession, source: str) -> DataFrame:
    """Estimate every song's release year, holding out the songs whose id ends in 0, 1 or 2."""
    is_holdout = F.substring("song_id", -1, 1).isin("0", "1", "2")
    return release_years.estimate_release_years(Tables(spark, source).songs, is_holdout)
