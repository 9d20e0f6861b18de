"""Web archives as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to its bundle, frame and offset within that frame. Tasks write uniquely named bundles,
and Spark commits the index. Readers only see bundles referenced by the index, so failed or retried
tasks cannot drop or duplicate records.

The folder must be accessible to both Spark and ``pyarrow.fs`` from every executor.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import SLICE_BYTES, Batches, map_batches, iter_slices
from playmart.llm.corpus import null_to_empty
from playmart.llm.seekable import FrameReader, FrameWriter
from playmart.llm.warc_records import Record, parse_record, record_id, serialize_record
from playmart.operators.joins import lookup_join, repartition_for_fanout
from playmart.storage.folders import Folder, escape_glob
from playmart.storage.scratch import materialize

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame int, offset long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

# Assign adjacent frames to the same task so that fewer tasks load each bundle's seek table.
_FRAMES_PER_READ = 64


class Archive:
    """Reads and writes a WARC archive in a folder. Reading a corrupt bundle fails the job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(Folder.at(spark, folder))

    def write(
        self,
        pages: DataFrame,
        *,
        revisit_bytes: int = 1000,
        frame_bytes: int = 1 << 17,
        bundle_bytes: int = 1 << 30,
        level: int = 3,
        captured_at: datetime | None = None,
    ) -> None:
        """Create the archive, with one record per row and the UTF-8 encoded HTML as its payload.

        Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is a
        response and the others are revisits of it. Null HTML becomes an empty payload. A null or
        empty URL reads back as null, and spaces and control characters in URLs are percent-encoded.
        Duplicate rows are each archived under the same record id, and a row with a null id is
        always a response. A record larger than ``frame_bytes`` produces an oversized frame.
        """
        bundles_dir = f"{self._folder}/bundles"
        warc_date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(batches: Batches) -> Iterator[Sequence]:
            filesystem, path = _resolve_filesystem(bundles_dir)
            filesystem.create_dir(path)
            records = map(Record._make, _iter_rows(batches, "payload"))
            for first_record in records:
                bundle_name = f"{uuid.uuid4().hex}.warc.zst"
                index_entries = []
                with filesystem.open_output_stream(
                    f"{path}/{bundle_name}", compression=None
                ) as file:
                    writer = FrameWriter(file, frame_bytes, level)
                    for record in chain([first_record], records):
                        location = writer.add(serialize_record(record, warc_date))
                        identifier = record_id(record.page_id, record.payload_digest)
                        index_entries.append(
                            (identifier, record.page_id, bundle_name, *location)
                        )
                        if len(index_entries) == 10_000:
                            yield list(zip(*index_entries))
                            index_entries = []
                        if file.tell() >= bundle_bytes:
                            break
                    writer.finish()
                if index_entries:
                    yield list(zip(*index_entries))

        index = map_batches(
            _build_records(pages, revisit_bytes), write_bundles, INDEX_SCHEMA
        )
        index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob(f"{self._folder}/index")
        )

    def fetch(self, index_entries: DataFrame) -> DataFrame:
        """Fetch the records for the given index rows, reading only their frames, once each."""
        bundles_dir = f"{self._folder}/bundles"

        def read_records(batches: Batches) -> Iterator[Record]:
            filesystem, path = _resolve_filesystem(bundles_dir)
            for bundle_name, bundle_rows in groupby(
                _iter_rows(batches, "bundle"), itemgetter(0)
            ):
                with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
                    reader = FrameReader(file)
                    for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                        frame = reader.frame(frame_index)
                        yield from (
                            parse_record(frame, offset)[0]
                            for _, _, offset in frame_rows
                        )

        frame_bucket = F.floor(F.col("frame") / _FRAMES_PER_READ)
        locations = repartition_for_fanout(
            index_entries.select("bundle", "frame", "offset"), "bundle", frame_bucket
        )
        sorted_locations = locations.sortWithinPartitions("bundle", "frame", "offset")
        return map_batches(
            sorted_locations,
            lambda batches: _to_column_batches(read_records(batches)),
            RECORD_SCHEMA,
        )

    def scan(self) -> DataFrame:
        """Read all records by scanning each bundle sequentially, without shuffling the index."""
        bundles_dir = f"{self._folder}/bundles"

        def read_records(batches: Batches) -> Iterator[Record]:
            filesystem, path = _resolve_filesystem(bundles_dir)
            for (bundle_name,) in _iter_rows(batches, "bundle"):
                with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
                    reader = FrameReader(file)
                    for frame in map(reader.frame, range(len(reader))):
                        offset = 0
                        while offset < len(frame):
                            record, offset = parse_record(frame, offset)
                            yield record

        bundle_names = repartition_for_fanout(
            self.index().select("bundle").distinct(), "bundle"
        )
        return map_batches(
            bundle_names,
            lambda batches: _to_column_batches(read_records(batches)),
            RECORD_SCHEMA,
        )


def _build_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Build the WARC record fields for each page.

    Duplicate payloads are detected by hash alone and the result is joined back by page, so a
    heavily duplicated payload cannot skew a partition. A second hash guards against known SHA-1
    collisions.
    """
    payload = null_to_empty("html").cast("binary")
    hash_cols = ["payload_digest", "second_hash"]
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        F.xxhash64(payload).alias("second_hash"),
    )
    candidates = hashed.filter(F.col("payload_bytes") >= revisit_bytes).select(
        "page_id", *hash_cols
    )
    candidates = materialize(candidates)
    responses = (
        candidates.groupBy(*hash_cols)
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("smallest"))
        .filter("smallest < refers_to")
        .drop("smallest")
    )
    revisits = (
        lookup_join(candidates, responses, hash_cols, "inner")
        .filter("page_id < refers_to")
        .distinct()
    )
    is_response = F.isnull("refers_to")
    return (
        hashed.join(materialize(revisits), ["page_id", *hash_cols], "left")
        .withColumn("record_type", F.when(is_response, "response").otherwise("revisit"))
        .withColumn("payload", F.when(is_response, F.col("payload")))
        .select(*Record._fields)
    )


def _iter_rows(batches: Batches, largest_column: str) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices(batch[largest_column]):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def _to_column_batches(records: Iterable[Record]) -> Iterator[Sequence]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.payload or b"") + len(record.payload_digest)
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
