"""Shared definitions of known users, listeners, sessions and play counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import empty_to_null

# A composite key is needed because a session may start before its user logs in.
SESSION_KEY = ["user_id", "session_id"]


def is_known_user() -> Column:
    """Check whether ``user_id`` is non-empty. It is an empty string for logged-out activity."""
    return F.col("user_id") != ""


def listeners() -> Column:
    """Return an aggregate expression for the exact distinct count of known users."""
    return F.count_distinct(empty_to_null("user_id"))


def filter_user_sessions(df: DataFrame) -> DataFrame:
    """Keep events or plays that have a known user and a non-null session id."""
    return df.filter(is_known_user() & F.isnotnull("session_id"))


def count_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count fact rows per group as ``plays``, including duplicates."""
    return plays.groupBy(*group_cols).agg(F.count("*").alias("plays"))
