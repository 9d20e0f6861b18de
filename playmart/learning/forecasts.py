"""User churn and upgrade prediction.

Models are trained on point-in-time user snapshots taken one horizon before the cutoff and at a few
earlier dates, each labelled with the outcome over the following horizon. To prevent leakage, no
data on or after the cutoff is used in features or training labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS
from playmart.functions.listening import is_known_user
from playmart.storage.scratch import materialize

COUNTED_PAGES = ("Plans", "Advert", "Like", "Dislike", "Error", "Cancel")

# Training snapshot offsets, in days before the latest date whose outcome is known by the cutoff.
_LOOKBACK_DAYS = (0, 7, 14)

# Pseudo-count added to each user's event total to smooth page rates towards zero.
_RATE_SMOOTHING = 20


@dataclass(frozen=True)
class ForecastSpec:
    """Definition of a forecast. Expressions refer to the columns of ``build_user_snapshots``."""

    horizon_days: int
    applies: Callable[[], Column]
    outcome: Callable[[], Column]
    features: tuple[str, ...]


LAPSE = ForecastSpec(
    horizon_days=14,
    applies=lambda: F.lit(True),
    outcome=lambda: F.col("later_events") == 0,
    features=(
        "log_idle_days",
        "log_active_days",
        "log_recent_days",
        "log_tenure_days",
        "has_cancelled",
        "like_rate",
        "dislike_rate",
        "error_rate",
    ),
)

UPGRADE = ForecastSpec(
    horizon_days=21,
    applies=lambda: F.col("is_free"),
    outcome=lambda: F.col("later_upgrades") > 0,
    features=(
        "plans_rate",
        "advert_rate",
        "log_idle_days",
        "log_recent_days",
        "has_cancelled",
    ),
)


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events by known user and epoch day. Forecasts need no other log data."""
    page, level = F.col("page"), F.col("level")
    return (
        events.filter(is_known_user() & F.isnotnull("ts"))
        .groupBy("user_id", F.floor(F.col("ts") / DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(page == "Upgrade").alias("upgrades"),
            F.max(F.when(level == "free", F.col("ts"))).alias("last_free"),
            F.max(F.when(level == "paid", F.col("ts"))).alias("last_paid"),
            *(F.count_if(page == name).alias(name.lower()) for name in COUNTED_PAGES),
        )
    )


def build_user_snapshots(
    daily_activity: DataFrame, as_of_days: list[int], horizon_days: int
) -> DataFrame:
    """Build user features at the start of each given epoch day, with outcomes over the horizon."""
    age = F.col("as_of") - F.col("day")
    in_history = age > 0
    in_horizon = age.between(1 - horizon_days, 0)

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    last_free, last_paid = (
        F.max(F.when(in_history, F.col(c))) for c in ("last_free", "last_paid")
    )
    smoothed_total = sum_if("events", in_history) + _RATE_SMOOTHING
    return (
        daily_activity.withColumn("as_of", F.explode(F.lit(as_of_days)))
        .groupBy("user_id", "as_of")
        .agg(
            F.log(F.min(F.when(in_history, age))).alias("log_idle_days"),
            F.log1p(F.least(F.max(age), F.lit(28))).alias("log_tenure_days"),
            F.log1p(F.count_if(age.between(1, 28))).alias("log_active_days"),
            F.log1p(F.count_if(age.between(1, 7))).alias("log_recent_days"),
            (sum_if("cancel", in_history) > 0).cast("double").alias("has_cancelled"),
            *(
                F.sqrt(sum_if(page.lower(), in_history) / smoothed_total).alias(
                    f"{page.lower()}_rate"
                )
                for page in COUNTED_PAGES
            ),
            F.coalesce(last_free > last_paid, F.isnotnull(last_free)).alias("is_free"),
            sum_if("events", in_horizon).alias("later_events"),
            sum_if("upgrades", in_horizon).alias("later_upgrades"),
        )
        .filter(F.isnotnull("log_idle_days"))
    )


def backtest(events: DataFrame, spec: ForecastSpec, cutoff: date) -> DataFrame:
    """Predict each user's ``probability`` at the start of ``cutoff``, with the actual ``outcome``.

    If the cutoff is today, this is a live forecast and ``outcome`` is not yet meaningful.
    """
    daily_activity = materialize(aggregate_daily_activity(events))
    cutoff_day = (cutoff - date(1970, 1, 1)).days
    horizon = spec.horizon_days
    training_days = [cutoff_day - horizon - offset for offset in _LOOKBACK_DAYS]
    examples = build_user_snapshots(
        daily_activity.filter(F.col("day") < cutoff_day), training_days, horizon
    )
    probability = _fit(examples.filter(spec.applies()), spec)
    return (
        build_user_snapshots(daily_activity, [cutoff_day], horizon)
        .filter(spec.applies())
        .select(
            "user_id", probability.alias("probability"), spec.outcome().alias("outcome")
        )
    )


def _fit(examples: DataFrame, spec: ForecastSpec) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if the training data has fewer than two classes.
    """
    label = spec.outcome().cast("double").alias("label")
    examples = materialize(examples.select(label, *spec.features))
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
        assembler.transform(examples)
    )
    terms = (
        F.col(name) * float(w) for name, w in zip(spec.features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
