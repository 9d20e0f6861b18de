"""Joins between a large, skewed table and much smaller lookup tables, with minimal shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, filter_by_key_hashes
from playmart.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
MAX_POPULAR_KEYS = 250_000

# Keys that exceed this fraction of the rows are salted into NUM_SALTS buckets.
HOT_KEY_THRESHOLD = 0.005
NUM_SALTS = 256

# Fraction of rows sampled to estimate key frequencies.
POPULARITY_SAMPLE = 0.02


def enrich(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner, left or anti join ``rows`` to ``lookup_df``, whose columns are strings or numbers.

    ``lookup_df`` is broadcast if its measured size is small enough. Otherwise only its rows for the
    most frequent keys are broadcast, subject to the same size check. Those keys usually account for
    most of ``rows`` and all of the skew, and are joined map-side, so only the long tail is
    shuffled. Key frequency is estimated, but affects only the join strategy, never the result. The
    partial broadcast reads ``rows`` three times, so it should be little more than a scan.
    """
    if _is_auto_broadcastable(lookup_df):
        return lookup_join(rows, lookup_df, on, how)
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    top_keys = _estimate_top_keys(rows, on, MAX_POPULAR_KEYS)
    top_lookup_df = materialize(filter_by_key_hashes(lookup_df, on, top_keys))
    if not _fits_broadcast(top_lookup_df):
        return lookup_join(rows, lookup_df, on, how)
    broadcast_joined = filter_by_key_hashes(rows, on, top_keys).join(
        F.broadcast(top_lookup_df), list(on), how
    )
    return broadcast_joined.unionByName(
        lookup_join(
            filter_by_key_hashes(rows, on, top_keys, "left_anti"), lookup_df, on, how
        )
    )


def star_join(
    rows: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to each dimension on its join key, reading ``rows`` only twice.

    Dimensions that pass a size check are broadcast-joined last, so their columns are never
    shuffled. For the rest, a single pass finds the hot keys, which are salted by the ``spread_by``
    column. That column should have high cardinality even within a single key, such as an ID.
    """
    small_dims, large_dims = {}, {}
    for key, dim_df in dimensions.items():
        if _is_auto_broadcastable(dim_df):
            small_dims[key] = dim_df
        elif _fits_broadcast(dim_df := materialize(dim_df)):
            small_dims[key] = F.broadcast(dim_df)
        else:
            large_dims[key] = dim_df
    hot_keys = _find_hot_keys(rows, list(large_dims)) if large_dims else {}
    for key, dim_df in large_dims.items():
        num_salts = F.when(F.xxhash64(key).isin(hot_keys[key]), NUM_SALTS).otherwise(1)
        salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        replicated_dim = dim_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        rows = salted_rows.join(replicated_dim, [key, "_salt"], "left").drop("_salt")
    for key, dim_df in small_dims.items():
        rows = rows.join(dim_df, key, "left")
    return rows


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return hashes of keys above ``HOT_KEY_THRESHOLD`` by column. May include false positives."""
    hashed = rows.select([F.xxhash64(key).alias(key) for key in keys])
    return dict(zip(keys, hashed.freqItems(keys, HOT_KEY_THRESHOLD).first()))


def _estimate_top_keys(rows: DataFrame, on: Sequence[str], max_keys: int) -> DataFrame:
    """Return hashes of the ``max_keys`` most frequent keys, estimated from a sample."""
    sampled_keys = rows.select(F.xxhash64(*on).alias("key")).sample(
        POPULARITY_SAMPLE, seed=1
    )
    ranked = sampled_keys.groupBy("key").count().orderBy(F.desc("count"))
    return materialize(ranked.limit(max_keys).select("key"))


def _is_auto_broadcastable(rows: DataFrame) -> bool:
    """Check whether the planner's estimate from file sizes is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    string_bytes = (
        F.coalesce(F.octet_length(c), F.lit(0))
        for c, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, F.lit(16 * len(rows.columns)).cast("bigint"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
