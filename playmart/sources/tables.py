"""Source tables for queries, read from a database or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.schemas import Table
from playmart.sources.files import (
    file_stream,
    records_from_file_table,
    records_from_line_table,
)
from playmart.sources.json_paths import PathList, parse_top_level_path
from playmart.storage.folders import escape_glob
from playmart.storage.warehouse import Warehouse


class Tables:
    """Read-only access to ``source``: a database name or a folder of ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source)
        self._in_catalog = self.source.isidentifier() and spark.catalog.databaseExists(
            source
        )

    def read(self, table: Table) -> DataFrame:
        if self._in_catalog:
            return self.spark.table(f"`{self.source}`.`{table.name}`")
        return self.spark.read.schema(table.schema).parquet(
            self._export(f"{table.name}.parquet")
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table's files as a stream with the declared schema."""
        reader = file_stream(self.spark)
        if self._in_catalog:
            return reader.table(f"`{self.source}`.`{table.name}`")
        # Streaming reads require a folder or glob pattern, but an export may be a single file.
        pattern = self._export(f"{{{table.name}.parquet}}")
        return reader.schema(table.schema).parquet(pattern)

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse with copies of ``tables`` for jobs that need write access."""
        return Warehouse.scratch(
            self.spark, {table: self.read(table) for table in tables}
        )

    def _export(self, name: str) -> str:
        return f"{escape_glob(self.source)}/{name}"

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.STAGING_EVENTS)

    @property
    def staged_songs(self) -> DataFrame:
        return self.read(schemas.STAGING_SONGS)

    @property
    def plays(self) -> DataFrame:
        return self.read(schemas.SONGPLAYS)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def songs(self) -> DataFrame:
        return self.read(schemas.SONGS)

    @property
    def artists(self) -> DataFrame:
        return self.read(schemas.ARTISTS)

    @property
    def time(self) -> DataFrame:
        return self.read(schemas.TIME)

    @property
    def log_records(self) -> DataFrame:
        """Raw activity logs from the ``log_lines`` table, one record per line."""
        return records_from_line_table(self.read(schemas.LOG_LINES))

    @property
    def song_records(self) -> DataFrame:
        """Raw song data from the ``song_files`` table, one record per file."""
        return records_from_file_table(self.read(schemas.SONG_FILES))

    def log_paths(self) -> PathList:
        """Return the JSON path for each staged event column, or None where missing or invalid."""
        ordinals = range(1, len(schemas.STAGING_EVENTS.columns) + 1)
        paths_df = self.read(schemas.LOG_PATHS).filter(
            F.col("ordinal").between(1, ordinals[-1])
        )
        paths_by_ordinal = {row.ordinal: row.json_path for row in paths_df.collect()}
        return [
            parse_top_level_path(paths_by_ordinal.get(ordinal)) for ordinal in ordinals
        ]
