"""Helpers for running numpy code over a DataFrame's Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.session import add_package_to_worker_path

# A slice's working set is tens of times its size; processing is fastest if that fits in CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROW_BITS = 10

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def configure_workers(spark: SparkSession) -> None:
    """Configure Python workers for text, with 8 MB batches unless the session sets a size.

    Spark's default batch is eight times larger, and several copies are held outside the JVM heap.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields columns as lists, numpy or Arrow arrays."""
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``func`` derives from a slice of texts."""

    def process_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield batch["doc_id"][row_slice], *func(batch["text"][row_slice])

    return map_batches(
        docs.select("doc_id", "text"), process_batches, f"doc_id long, {schema}"
    )


def iter_slices(
    texts: pa.Array,
    target_bytes: int = SLICE_BYTES,
    max_rows: int = 1 << SLICE_ROW_BITS,
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each. Longer texts are not split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        stop_by_size = (
            np.searchsorted(
                end_offsets, (end_offsets[start - 1] if start else 0) + target_bytes
            )
            + 1
        )
        stop = min(int(stop_by_size), start + max_rows, len(end_offsets))
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches.

    Each batch is yielded with its group boundaries. The caller must keep the groups small.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        bounds = find_run_bounds(keys)
        if buffered and buffered[0][key][0].as_py() == keys[0]:
            buffered.append(batch[: bounds[1]])
            bounds = bounds[1:]
        if len(bounds) == 1:
            continue
        if buffered:
            yield _concat_group(buffered)
        if len(bounds) > 2:
            yield batch[bounds[0] : bounds[-2]], bounds[:-1] - bounds[0]
        buffered = [batch.take(np.arange(bounds[-2], bounds[-1]))]
    if buffered:
        yield _concat_group(buffered)


def _concat_group(batches: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
    group = pa.concat_batches(batches)
    return group, np.array([0, len(group)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and zero-based position in the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_bounds(sizes)[group_ids]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into its elements and their row indices. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)
