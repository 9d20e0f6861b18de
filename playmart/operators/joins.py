"""Joins and set differences that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 8-byte key hashes to broadcast when prefiltering an existing table.
MAX_BROADCAST_HASHES = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's label as ``label_col``."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that is always eligible for AQE skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream depends on its partitioning. Aggregating by the join key just before or after the
    join silently disables the optimization. Adding the key's hash to the join keys matches the same
    rows, but gives the join its own partitioning.

    No broadcast hint is applied: Spark broadcasts automatically when it finds a side small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"equal keys hash alike only if both sides give {keys} the same types"
        )
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def repartition_for_fanout(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition ahead of an operation that multiplies the row count.

    An explicit partition count stops AQE from coalescing partitions based on their input size,
    which understates the downstream work.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in ``existing_df``. Rows with a null key are always kept."""
    return lookup_join(df, existing_df.select(key).distinct(), key, "left_anti").select(
        df.columns
    )


def filter_not_in(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Apply SQL's ``key NOT IN (existing keys)`` without the broadcast that Spark would force.

    Unlike in ``filter_new_keys``, null keys are kept only if ``existing_df`` is empty, and a null
    key in ``existing_df`` filters out every row.
    """
    is_empty = existing_df.agg(F.count("*") == 0).scalar()
    has_no_null = existing_df.agg(F.count_if(F.isnull(key)) == 0).scalar()
    return filter_new_keys(
        df.filter(is_empty | (has_no_null & F.isnotnull(key))), existing_df, key
    )


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch: DataFrame, batch_size: int, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that share a key with a batch of ``batch_size`` rows.

    For a small batch, its key hashes are broadcast to drop non-matching rows during the scan,
    before any shuffle. For a large batch, ``existing_df`` is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_HASHES:
        return existing_df
    return filter_by_key_hashes(existing_df, on, batch.select(F.xxhash64(*on)))


def filter_by_key_hashes(
    df: DataFrame, on: Sequence[str], hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter rows by their key's ``xxhash64``. ``hashes`` must be small enough to broadcast."""
    broadcast_hashes = F.broadcast(hashes.toDF("_key_hash"))
    return df.join(broadcast_hashes, F.xxhash64(*on) == F.col("_key_hash"), how)


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows missing from ``existing_df``, compared on the columns of ``df``.

    The comparison is null-safe. It uses one shuffle, with map-side deduplication of both inputs.
    """
    combined = df.withColumn("_stored", F.lit(False)).unionByName(
        existing_df.select(*df.columns, F.lit(True).alias("_stored"))
    )
    deduplicated = combined.groupBy(*df.columns).agg(F.max("_stored").alias("_stored"))
    return deduplicated.filter(~F.col("_stored")).drop("_stored")
