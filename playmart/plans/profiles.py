"""User profile upserts (SCD Type 1) and subscription level history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import HOUR_MS, floor_ms, is_valid_epoch_ms, instant
from playmart.functions.listening import is_known_user
from playmart.operators.constraints import first_violation
from playmart.operators.joins import lookup_join, union_by_name
from playmart.operators.ranking import first_per_group
from playmart.operators.sequences import with_next, with_previous
from playmart.schemas import USERS
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def get_profile_versions(events: DataFrame) -> DataFrame:
    """Return each distinct user profile with its latest event timestamp as ``last_ts``."""
    valid_events = events.dropna(subset=["user_id", "ts"])
    return valid_events.groupBy(*USERS.columns).agg(F.max("ts").alias("last_ts"))


def get_latest_profiles(versions: DataFrame) -> DataFrame:
    """Return the latest profile per user, breaking ties by level, name and gender, descending.

    A null ``last_ts`` is treated as the oldest. The result does not depend on how the versions
    were batched, so it can be merged incrementally with later versions.
    """
    precedence = ["last_ts", "level", "first_name", "last_name", "gender"]
    return first_per_group(versions, ["user_id"], [F.desc(name) for name in precedence])


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert the latest valid profiles into the user dimension, leaving one row per user.

    Returns the merged rows, each with the ``action`` taken: inserted, updated or unchanged. The
    existing table is replaced only after the merged table is fully written.
    """
    existing = warehouse.read(USERS)
    versions = get_profile_versions(events).filter(first_violation(USERS).isNull())
    merged = get_latest_profiles(union_by_name([versions, existing])).select(
        USERS.columns
    )

    profile = F.struct(*USERS.columns)
    previous_profiles = existing.select("user_id", profile.alias("earlier")).distinct()
    action = (
        F.when(F.count("earlier") == 0, "inserted")
        .when(F.bool_or(F.col("earlier") == profile), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        lookup_join(previous_profiles, merged, "user_id", "right")
        .groupBy(*USERS.columns)
        .agg(action.alias("action"))
    )
    warehouse.replace(USERS, changes)
    return changes


def build_level_history(events: DataFrame) -> DataFrame:
    """Build each known user's contiguous free and paid periods as ``[valid_from, valid_to)``.

    Paid takes precedence if both levels share a timestamp. The current period is open-ended.
    """
    is_valid = (
        is_known_user() & is_valid_epoch_ms("ts") & F.col("level").isin("free", "paid")
    )
    levels_by_ts = (
        events.filter(is_valid)
        .groupBy("user_id", "ts")
        .agg(F.bool_or(F.col("level") == "paid").alias("paid"))
    )
    hour = floor_ms("ts", HOUR_MS)
    changes = (
        with_previous(levels_by_ts, ["user_id"], ["ts"], hour, "paid", ["was_paid"])
        .filter(~F.col("paid").eqNullSafe(F.col("was_paid")))
        .drop("was_paid")
    )
    periods = with_next(changes, ["user_id"], ["ts"], hour, "ts", ["next_ts"])
    return periods.select(
        "user_id",
        instant("ts").alias("valid_from"),
        instant("next_ts").alias("valid_to"),
        F.when(F.col("paid"), "paid").otherwise("free").alias("level"),
        F.isnull("next_ts").alias("is_current"),
    )
