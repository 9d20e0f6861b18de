"""Window functions for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize


def with_next(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    period: Column,
    value: str,
    names: Sequence[str],
) -> DataFrame:
    """Add ``value`` from the following rows of the same group, as a skew-resistant ``lead``.

    Args:
        order: Columns that sort a group's rows without ties.
        period: A coarse bucket, such as the hour, that is non-decreasing in ``order``. A task
            processes either one period of a group or the boundary rows of all its periods.
        names: Output column names: the first for offset 1, the second for offset 2, and so on.
    """
    return _with_adjacent_values(
        rows, group, order, period, value, names, F.lead, F.lag
    )


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    period: Column,
    value: str,
    names: Sequence[str],
) -> DataFrame:
    """Add ``value`` from the preceding rows of the same group. See ``with_next``."""
    return _with_adjacent_values(
        rows, group, order, period, value, names, F.lag, F.lead
    )


def _with_adjacent_values(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    period: Column,
    value: str,
    names: Sequence[str],
    offset_fn: Callable[..., Column],
    reverse_offset_fn: Callable[..., Column],
) -> DataFrame:
    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: offset_fn(value, offset).over(window)
            for offset, name in enumerate(names, 1)
        }

    period_window = Window.partitionBy(*group, "_period").orderBy(*order)
    flagged = rows.withColumn("_period", period).withColumns(
        {
            "_looks_out": offset_fn(F.lit(False), len(names), True).over(period_window),
            "_looked_at": reverse_offset_fn(F.lit(False), len(names), True).over(
                period_window
            ),
            **build_offset_columns(period_window),
        }
    )
    # Offsets that cross periods can be resolved from the boundary rows of each period alone.
    group_window = Window.partitionBy(*group).orderBy(*order)
    boundary_rows = flagged.filter("_looks_out OR _looked_at").withColumns(
        build_offset_columns(group_window)
    )
    result = flagged.filter("NOT _looks_out").unionByName(
        boundary_rows.filter("_looks_out")
    )
    return result.drop("_period", "_looks_out", "_looked_at")


def with_next_time(
    rows: DataFrame,
    group: Sequence[str],
    time_col: str,
    period: Column,
    output_col: str,
) -> DataFrame:
    """Add the group's next strictly later ``time_col``. Unlike ``with_next``, ties are allowed."""

    def get_next_time(window: WindowSpec) -> Column:
        later_time = F.lag(time_col).over(window)
        return F.min(F.when(later_time > F.col(time_col), later_time)).over(
            _cumulative_window(window)
        )

    period_window = Window.partitionBy(*group, "_period").orderBy(F.desc(time_col))
    flagged = rows.withColumn("_period", period).withColumns(
        {
            "_near": get_next_time(period_window),
            "_looked_at": F.lead(F.lit(False), 1, True).over(period_window),
        }
    )
    group_window = Window.partitionBy(*group).orderBy(F.desc(time_col))
    boundary_rows = flagged.filter("_near IS NULL OR _looked_at").withColumn(
        output_col, get_next_time(group_window)
    )
    resolved_rows = flagged.filter("_near IS NOT NULL").withColumn(
        output_col, F.col("_near")
    )
    return resolved_rows.unionByName(boundary_rows.filter("_near IS NULL")).drop(
        "_period", "_near", "_looked_at"
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add the cumulative sum of ``amount`` as ``running_total`` and its total as ``group_total``.

    Rows are range-partitioned evenly. Each partition computes a local cumulative sum and adds the
    subtotals of the preceding partitions. The ``group`` columns must not be null.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        rows.withColumn("_amount", amount)
        .repartitionByRange(*group, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group, "_range")
        .agg(F.sum("_amount").alias("_subtotal"))
        .select(
            *group,
            "_range",
            F.coalesce(F.sum("_subtotal").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(full_window).alias("group_total"),
        )
    )
    running_window = _cumulative_window(
        Window.partitionBy(*group, "_range").orderBy(*order)
    )
    local_sums = partitioned.withColumn(
        "_within", F.sum("_amount").over(running_window)
    )
    return lookup_join(local_sums, offsets, [*group, "_range"], "inner").select(
        *rows.columns,
        (F.col("_offset") + F.col("_within")).alias("running_total"),
        "group_total",
    )


def rank_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` with their 1-based rank as ``number``.

    The ranks preserve sort order and are much cheaper to shuffle than strings.
    """
    values = materialize(rows.select(column).filter(F.isnotnull(column)).distinct())
    ranked = with_running_total(values, [], [column], F.lit(1))
    return materialize(ranked.select(column, F.col("running_total").alias("number")))
