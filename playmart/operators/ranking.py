"""Top-k row selection, per group or across a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in sort order."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("rank")


def global_top_k(df: DataFrame, value_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest numeric ``value_col``, with a 1-based ``rank``."""
    top_rows = df.orderBy(F.desc(value_col), tiebreak_col).limit(k)
    entry = F.struct(
        -F.col(value_col), tiebreak_col, F.struct(*df.columns).alias("row")
    )
    sorted_entries = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = sorted_entries.select(F.posexplode("entries").alias("position", "entry"))
    return ranked.select("entry.row.*", (F.col("position") + 1).alias("rank"))


def get_latest_distinct_rows(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the latest distinct rows per key, including ties. Null keys and times are ignored.

    Rows that differ only in time are deduplicated first, so a hot key's duplicates cause no skew.
    """
    deduped = (
        df.dropna(subset=[key_col, time_col])
        .groupBy(*(name for name in df.columns if name != time_col))
        .agg(F.max(time_col).alias(time_col))
    )
    recency_rank = F.rank().over(Window.partitionBy(key_col).orderBy(F.desc(time_col)))
    return (
        deduped.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .select(df.columns)
    )
