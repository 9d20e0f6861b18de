"""Helpers for reading corpus tables and selecting documents by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.storage.folders import escape_glob
from playmart.storage.scratch import materialize

# Row limit for broadcasting a narrow numeric table to avoid shuffling document text.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{escape_glob(base_dir)}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted to support names with dots or backticks."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def materialize_with_broadcast_hint(ids: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``."""
    filtered_docs = docs.join(
        materialize_with_broadcast_hint(excluded_ids.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    return filtered_docs.select(quoted_columns(docs))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.isnotnull("doc_id"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Only rows with a duplicate id are shuffled.
    """
    docs = drop_null_ids(docs)
    duplicate_ids = materialize_with_broadcast_hint(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row = F.struct(*quoted_columns(docs))
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.max_by(row, F.struct(null_to_empty("text"), F.to_json(row))).alias("row")
        )
        .select("row.*")
    )
    return deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` assigns a document to ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_by_hash(
    df: DataFrame, max_rows: int, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Take a uniform, deterministic sample of at most ``max_rows`` narrow rows, by lowest hash.

    A map-side filter drops much larger hashes, so only about ``max_rows`` rows are ever sorted.
    """
    fraction = min((1.1 * max_rows + 1000) / max(df.count(), 1), 1)
    candidates = df.filter(
        F.xxhash64(*key_cols) <= int(fraction * (1 << 64)) - (1 << 63) - 1
    )
    return materialize(
        candidates.orderBy(F.xxhash64(*key_cols), *key_cols).limit(max_rows)
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` documents' ``doc_id`` and ``label``, averaging labels per id."""
    valid_labels = drop_null_ids(labels).filter(F.isnotnull("label"))
    return sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")), max_rows
    )
