"""Surrogate keys that are unique across loads and need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33
_TASK_BITS = 20
_BLOCK_BITS = _ROW_BITS + _TASK_BITS
_NUM_BLOCKS = 1 << (63 - _BLOCK_BITS)


class SurrogateKeyGenerator:
    """Generates non-consecutive 64-bit values of ``key`` for loads into an append-only table.

    The low bits hold the partition ID and the high bits hold the row index. A load therefore
    consumes key space in proportion to its rows per partition rather than its partition count,
    which leaves room for millions of loads.
    """

    def __init__(self, key: str, recent_df: DataFrame | None = None):
        """Seed the high-water mark from ``recent_df`` (rows with high keys) to avoid a full scan."""
        self._key = key
        self._largest = (
            None if recent_df is None else recent_df.agg(F.max(key)).first()[0]
        )

    def number(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Prepend a surrogate key column that is unique across ``df`` and ``existing_df``.

        The keys can change on recomputation, so write the result and read it back.
        """
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        partition_id = F.when(
            F.spark_partition_id() < (1 << _TASK_BITS), F.spark_partition_id()
        ).otherwise(
            F.raise_error(
                f"cannot number the rows of more than {1 << _TASK_BITS} tasks"
            )
        )
        offset = F.shiftleft(row_index, _TASK_BITS) + partition_id
        return df.select((offset + self._first_free(existing_df)).alias(self._key), "*")

    def _first_free(self, existing_df: DataFrame) -> int:
        """Return the start of an unused key range that is large enough for any load."""
        key = F.col(self._key)
        # Predicate pushdown lets the scan skip files whose keys are all below the high-water mark.
        recent_df = (
            existing_df
            if self._largest is None
            else existing_df.filter(key >= self._largest)
        )
        self._largest = recent_df.agg(F.max(key)).first()[0]
        if self._largest is None:
            return 0 if recent_df is existing_df else self._first_free(existing_df)
        if self._largest >> _BLOCK_BITS < _NUM_BLOCKS - 1:
            return self._largest + 1
        used_blocks = set(
            existing_df.agg(F.collect_set(F.shiftright(key, _BLOCK_BITS))).first()[0]
        )
        for block in (*range(_NUM_BLOCKS), *range(-_NUM_BLOCKS, 0)):
            if block not in used_blocks:
                return block << _BLOCK_BITS
        raise OverflowError(
            f"the stored values of {self._key} leave no room for new ones"
        )
