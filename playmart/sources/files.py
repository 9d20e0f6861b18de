"""Read records recursively from the files in a folder. ``file_path`` is relative to the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart.operators.joins import lookup_join
from playmart.storage.folders import Folder, escape_glob
from playmart.storage.scratch import materialize

# Spark creates one input partition per few dozen small files. Coalesce them by this factor.
_SMALL_FILE_COALESCE_FACTOR = 256

# Streams process their backlog in micro-batches of this size, so a restart repeats at most one.
BYTES_PER_BATCH = 256 << 30


def read_lines(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read one record per line from ``folder``, optionally limited to the subfolder ``prefix``.

    ``line_no`` is null because large files are split across tasks, which do not know their starting
    line number. ``read_numbered_lines`` populates it at the cost of a second scan.
    """
    return _to_line_records(_scan_lines(spark, folder, prefix), folder)


def read_numbered_lines(
    spark: SparkSession, folder: str, prefix: str = ""
) -> DataFrame:
    """Read lines like ``read_lines``, adding the 1-based line number within each file.

    Offsets are computed from per-split line counts, so only those counts need to be sorted.
    """
    split_keys = ["file_path", "split_start"]
    lines_df = _scan_lines(spark, folder, prefix).select(
        _relative_path(spark, folder),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_text"),
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (running_count - F.col("n") + 1 - F.col("first")).alias("shift")
    )
    return lookup_join(lines_df, materialize(offsets_df), split_keys, "inner").select(
        "file_path", (F.col("position") + F.col("shift")).alias("line_no"), "raw_text"
    )


def file_stream(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the same records as ``read_lines`` from files as they arrive in ``folder``."""
    reader = file_stream(spark, bytes_per_batch)
    lines_df = reader.text(escape_glob(folder), lineSep="\n", recursiveFileLookup=True)
    return _to_line_records(lines_df, folder)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one record per file, coalescing partitions to avoid writing many small files."""
    # The binary reader opens a small file several times faster than the text reader does.
    files_df = spark.read.load(
        escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    num_partitions = files_df.rdd.getNumPartitions() // _SMALL_FILE_COALESCE_FACTOR
    records_df = records_from_file_table(
        files_df.select(_relative_path(spark, folder), "content")
    )
    return records_df.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def records_from_line_table(lines_df: DataFrame) -> DataFrame:
    """Convert a table of ``file_path``, ``line_no`` and ``line`` to one record per line."""
    return lines_df.select("file_path", "line_no", F.col("line").alias("raw_text"))


def records_from_file_table(files_df: DataFrame) -> DataFrame:
    """Convert a table of ``file_path`` and ``content`` to one record per file."""
    raw_text = F.col("content").cast("string").alias("raw_text")
    return files_df.select(
        "file_path", F.lit(1).cast("bigint").alias("line_no"), raw_text
    )


def _scan_lines(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    location = escape_glob(f"{folder}/{prefix}")
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True)


def _to_line_records(lines_df: DataFrame, folder: str) -> DataFrame:
    return lines_df.select(
        _relative_path(lines_df.sparkSession, folder),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("raw_text"),
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    root_url = Folder.at(spark, folder).url.rstrip("/") + "/"
    encoded = F.substr(F.col("_metadata.file_path"), F.lit(len(root_url) + 1))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_path")
