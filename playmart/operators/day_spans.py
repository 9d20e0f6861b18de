"""Date ranges covered by a batch, used as filters to prune scans of a table's history."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SPANS = 16


@dataclass(frozen=True)
class DaySpans:
    """A bounded set of epoch-day ranges covering every day in a batch, and possibly extra days.

    Attributes:
        rows: Number of rows in the batch with a non-null day.
    """

    spans: tuple[tuple[int, int], ...]
    rows: int

    @classmethod
    def of(cls, batch: DataFrame, day: Column) -> DaySpans:
        """Compute a batch's spans, collecting one row per week regardless of batch size."""
        weeks = (
            batch.select(F.unix_date(day).alias("day"))
            .dropna()
            .groupBy(F.floor(F.col("day") / 7))
            .agg(
                F.min("day").alias("first"),
                F.max("day").alias("last"),
                F.count("*").alias("n"),
            )
            .collect()
        )
        spans = sorted((week.first, week.last) for week in weeks)
        return cls(_merge_closest_spans(spans), sum(week.n for week in weeks))

    def widened(self, days: int) -> DaySpans:
        """Return the spans extended by ``days`` on both sides."""
        return DaySpans(
            tuple((start - days, end + days) for start, end in self.spans), self.rows
        )

    def begin_by(self, day: Column) -> Column:
        """Check whether the first span starts on or before ``day``."""
        return day >= _date_literal(self.spans[0][0]) if self.spans else F.lit(False)

    def overlap(self, first_day: Column | str, last_day: Column | str) -> Column:
        """Check whether an inclusive date range overlaps any span."""
        predicates = [
            (F.to_date(last_day) >= _date_literal(start))
            & (F.to_date(first_day) <= _date_literal(end))
            for start, end in self.spans
        ]
        return reduce(operator.or_, predicates, F.lit(False))

    def contain(self, day: str) -> Column:
        """Check whether a date column falls within any span."""
        return self.overlap(day, day)


def build_day_filter(df: DataFrame) -> Column:
    """Build an IN filter on the exact ``day`` values in ``df``. The calendar bounds its size."""
    return F.unix_date("day").isin(df.agg(F.collect_set(F.unix_date("day"))).first()[0])


def _date_literal(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))


def _merge_closest_spans(spans: list[tuple[int, int]]) -> tuple[tuple[int, int], ...]:
    """Merge sorted, disjoint spans into at most ``_MAX_SPANS``, preserving the widest gaps."""
    if not spans:
        return ()
    gaps = {
        index: spans[index][0] - spans[index - 1][1] for index in range(1, len(spans))
    }
    widest_gaps = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_SPANS - 1]
    boundaries = [
        0,
        *sorted(index for index in widest_gaps if gaps[index] > 1),
        len(spans),
    ]
    return tuple(
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(boundaries, boundaries[1:])
    )
