"""Fingerprints for deduplicating wide rows without shuffling or storing all of their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint_rows(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` plus a 128-bit fingerprint of all other columns."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (x, null) from (null, x).
    hash_inputs = [
        expr
        for c in df.columns
        if c not in keep_cols
        for expr in (F.isnull(c), F.col(c))
    ]
    hash_cols = [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    return df.select(*keep_cols, *hash_cols)


def deduplicate_by_fingerprint(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the ``keep_cols`` of ``df.distinct()`` using a much smaller shuffle."""
    return fingerprint_rows(df, keep_cols).distinct().drop(*FINGERPRINT_COLUMNS)
