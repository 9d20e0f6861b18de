"""The daily balance of paying subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.instants import MIN_EPOCH_MS, is_valid_epoch_ms, utc_day
from playmart.functions.listening import is_known_user
from playmart.operators.sequences import with_running_total

# Subscription states. If a user has two at the same timestamp, the higher value takes precedence.
FREE, PAID, CANCELLED = STATES = range(3)


def subscriber_balance(events: DataFrame) -> DataFrame:
    """Return the opening and closing subscriber counts, gains and losses per UTC day with events.

    A user's end-of-day state comes from their latest event up to that point. Events are
    pre-aggregated to one value per user and day before the shuffle, so even the most active account
    has few rows to sort.
    """
    state = (
        F.when(F.col("page") == "Cancel", CANCELLED)
        .when(F.col("level") == "paid", PAID)
        .when(F.col("level") == "free", FREE)
    )
    latest_state = F.max((F.col("ts") - MIN_EPOCH_MS) * len(STATES) + state) % len(
        STATES
    )
    end_of_day_states = (
        events.filter(is_known_user() & is_valid_epoch_ms("ts") & state.isNotNull())
        .groupBy("user_id", utc_day("ts").alias("day"))
        .agg(latest_state.alias("now"))
        .withColumn(
            "before", F.lag("now").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    previous_state = F.col("before")
    current_state = F.col("now")
    transitions = {
        "first_seen": previous_state.isNull() & (current_state == PAID),
        "upgraded": (previous_state != PAID) & (current_state == PAID),
        "downgraded": (previous_state == PAID) & (current_state == FREE),
        "cancelled": (previous_state == PAID) & (current_state == CANCELLED),
    }
    daily_counts = end_of_day_states.groupBy("day").agg(
        *(F.count_if(condition).alias(name) for name, condition in transitions.items())
    )
    net_change = F.expr("first_seen + upgraded - downgraded - cancelled")
    running_totals = with_running_total(
        daily_counts.withColumn("log", F.lit(0)), ["log"], ["day"], net_change
    )
    closing = F.col("running_total")
    return running_totals.select(
        "day",
        (closing - net_change).alias("opening"),
        *transitions,
        closing.alias("closing"),
    )
