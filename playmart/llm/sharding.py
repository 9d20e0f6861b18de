"""Size-balanced sharding by histogram sort, using only DataFrame functions.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each iteration
counts the exact bytes below a set of probe keys and refines the probes wherever a splitter is not
yet within tolerance. Only counts are shuffled during this search; the rows are shuffled once.

The counts also give the row offset of each probe. The key ranges between probes can therefore be
sorted and numbered by separate tasks, so no task has to hold a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import null_to_empty, unique_column_name
from playmart.session import shuffle_partitions
from playmart.storage.scratch import materialize

# Each iteration splits a key range 256 ways. A key's low bits only break ties between duplicates.
STEP_BITS = 8
COPY_BITS = 24


@dataclass(frozen=True)
class KeyRange:
    """A range of ``2 ** bits`` keys from ``start``, with its exact byte size and byte/row offsets."""

    start: int
    bits: int
    bytes_below: int
    rows_below: int
    size: int
    has_one_key: bool

    @property
    def end(self) -> int:
        return self.start + (1 << self.bits)

    def nearest_end(self, target: float) -> tuple[float, int]:
        """Return ``(error, key)`` for the range boundary closest to byte offset ``target``."""
        return min(
            (abs(self.bytes_below - target), self.start),
            (abs(self.bytes_below + self.size - target), self.end),
        )


@dataclass(frozen=True)
class Histogram:
    """The start key of every shard after the first, and the split and leaf key ranges counted."""

    splitters: list[int]
    divided: list[KeyRange]
    undivided: list[KeyRange]

    def range_start(self, key: Column) -> Column:
        """Return the start of the leaf range that contains ``key``."""
        start = _floor_key(key, 64 - STEP_BITS)
        for bits in sorted({parent.bits for parent in self.divided}, reverse=True):
            parents = [parent for parent in self.divided if parent.bits == bits]
            start = F.when(
                _is_in_ranges(key, parents), _floor_key(key, bits - STEP_BITS)
            ).otherwise(start)
        return start

    def places(self) -> pa.Table:
        """Return a lookup table of each leaf range's start key, shard and first slot."""
        ranges = sorted(self.undivided, key=lambda r: r.start)
        shards = [bisect_right(self.splitters, r.start) for r in ranges]
        shard_offsets: dict[int, int] = {}
        slots = [
            r.rows_below - shard_offsets.setdefault(shard, r.rows_below)
            for r, shard in zip(ranges, shards)
        ]
        schema = pa.schema(
            {"start": pa.int64(), "shard": pa.int32(), "slot": pa.int64()}
        )
        return pa.table([[r.start for r in ranges], shards, slots], schema=schema)


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (zero-based position within the shard) to every row.

    The size is the text's UTF-8 length plus one separator byte, so null or empty text has size 1.
    Rows are ordered by text hash, which mixes sources and keeps duplicate texts adjacent. Each shard
    boundary deviates from its ideal offset by at most ``tolerance`` times the shard size or half the
    largest row, whichever is greater. Duplicate texts span shards only if this bound requires it.

    Rows with a null id are assigned like any other, and duplicate rows get consecutive slots in the
    same shard. Small inputs may leave some shards empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(null_to_empty("text")).cast("long") + 1
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - COPY_BITS
    )
    sort_key = _floor_key(F.xxhash64(null_to_empty("text")), COPY_BITS).bitwiseOR(
        tiebreaker
    )
    sizes = materialize(docs.select(sort_key.alias("key"), size.alias("size")))
    histogram = find_shard_boundaries(sizes, shards, tolerance)

    key_col, start_col, assignment_col = (
        unique_column_name(docs, name) for name in ("_key", "_start", "_place")
    )
    range_assignments = docs.sparkSession.createDataFrame(histogram.places()).select(
        F.col("start").alias(start_col), F.struct("shard", "slot").alias(assignment_col)
    )
    offset_in_range = (
        F.row_number().over(
            Window.partitionBy(start_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    return (
        docs.withColumns({key_col: sort_key, "size": size})
        .withColumn(start_col, histogram.range_start(F.col(key_col)))
        .join(F.broadcast(range_assignments), start_col, "left")
        .withColumns(
            {
                "shard": F.col(assignment_col)["shard"],
                "slot": F.col(assignment_col)["slot"] + offset_in_range,
            }
        )
        .drop(key_col, start_col, assignment_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: int = 16, tolerance: float = 0.001
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir)


def find_shard_boundaries(sizes: DataFrame, shards: int, tolerance: float) -> Histogram:
    """Find splitters for rows with a 64-bit ``key`` and positive ``size`` in at most 8 iterations.

    A range is split while it contains an unresolved splitter or more than one task's share of the
    bytes. Each iteration therefore collects at most 256 counts per shard and shuffle partition,
    regardless of the data.
    """
    total_bytes, max_row_bytes = sizes.agg(F.sum("size"), F.max("size")).first()
    if not total_bytes:
        return Histogram([], [], [])
    max_error = tolerance * total_bytes / shards
    max_task_bytes = max(
        total_bytes / shuffle_partitions(sizes.sparkSession), max_row_bytes
    )
    targets = [total_bytes * shard / shards for shard in range(1, shards)]
    splitters, split_ranges, leaf_ranges = [], [], []
    parents = [KeyRange(-(1 << 63), 64, 0, 0, total_bytes, False)]
    while parents:
        ranges = _count_subranges(sizes, parents)
        byte_offsets = [r.bytes_below for r in ranges]
        to_split = {r for r in ranges if r.size > max_task_bytes and not r.has_one_key}
        unresolved = []
        for target in targets:
            target_range = ranges[bisect_right(byte_offsets, target) - 1]
            error, splitter = target_range.nearest_end(target)
            is_single_text = target_range.bits <= COPY_BITS
            if (
                target_range.has_one_key
                or error <= max_error
                or (is_single_text and error <= max_row_bytes / 2)
            ):
                splitters.append(splitter)
            else:
                unresolved.append(target)
                to_split.add(target_range)
        targets = unresolved
        parents = [r for r in ranges if r in to_split]
        split_ranges += parents
        leaf_ranges += [r for r in ranges if r not in to_split]
    return Histogram(sorted(splitters), split_ranges, leaf_ranges)


def _count_subranges(sizes: DataFrame, parents: list[KeyRange]) -> list[KeyRange]:
    """Split equal-width parent ranges and return their non-empty subranges in key order."""
    key = F.col("key")
    bits = parents[0].bits - STEP_BITS
    in_range_rows = (
        sizes if parents[0].bits == 64 else sizes.filter(_is_in_ranges(key, parents))
    )
    counts = in_range_rows.groupBy(_floor_key(key, bits)).agg(
        F.sum("size"), F.count("*"), F.min(key) == F.max(key)
    )
    subranges = []
    parent_iter = iter(parents)
    parent = None
    for start, size, row_count, has_one_key in sorted(counts.collect()):
        if parent is None or start >= parent.end:
            parent = next(parent_iter)
            bytes_below = parent.bytes_below
            rows_below = parent.rows_below
        subranges.append(
            KeyRange(start, bits, bytes_below, rows_below, size, has_one_key)
        )
        bytes_below += size
        rows_below += row_count
    return subranges


def _floor_key(key: Column, bits: int) -> Column:
    return key.bitwiseAND(F.lit(-(1 << bits)))


def _is_in_ranges(key: Column, ranges: list[KeyRange]) -> Column:
    return _floor_key(key, ranges[0].bits).isin([r.start for r in ranges])
