"""Audits of the key constraints that the star schema declares but does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import key_to_string
from playmart.operators.constraints import find_orphans, find_duplicate_keys
from playmart.operators.enrichment import enrich
from playmart.operators.joins import union_by_name
from playmart.schemas import Table


def find_duplicate_primary_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate primary keys with their total and distinct row counts.

    Duplicates are detected on the key column alone; full rows are compared only for those keys.
    """
    return (
        enrich(df, find_duplicate_keys(df, [table.key]), [table.key], "inner")
        .distinct()
        .groupBy(table.key, "row_count")
        .agg(F.count("*").alias("distinct_rows"))
        .select(
            F.lit(table.name).alias("table_name"),
            key_to_string(table.schema[table.key]).alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def find_simultaneous_plays(plays: DataFrame) -> DataFrame:
    """Find timestamps at which a user has more than one play.

    A single distinct song suggests a duplicate load; multiple songs suggest an ambiguous match.
    """
    return find_duplicate_keys(
        plays,
        ["start_time", "user_id"],
        F.count_distinct("song_id").alias("distinct_songs"),
        F.min("songplay_id").alias("first_songplay_id"),
    )


def find_missing_parents(
    plays: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per play and foreign key that has no matching dimension row."""
    return union_by_name(
        find_orphans(
            plays.select("songplay_id", table.key), dimension_df, table.key
        ).select(
            "songplay_id",
            F.lit(table.key).alias("column_name"),
            key_to_string(table.schema[table.key]).alias("missing_value"),
        )
        for table, dimension_df in dimensions.items()
    )


def measure_bucket_skew(
    df: DataFrame, candidates: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Measure the data skew of each candidate bucketing column in a single scan.

    ``skew`` is the largest bucket's row count divided by the mean across all buckets. It estimates
    the slowdown factor of the slowest task in a bucketed join.
    """
    bucket_exprs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.pmod(F.hash(c), F.lit(buckets)).alias("bucket"),
        )
        for c in candidates
    ]
    sizes = (
        df.select(F.inline(F.array(*bucket_exprs)))
        .groupBy("column_name", "bucket")
        .count()
    )
    return sizes.groupBy("column_name").agg(
        F.count("*").alias("used_buckets"),
        F.max("count").alias("largest_bucket_rows"),
        (F.max("count") * buckets / F.sum("count")).alias("skew"),
    )
