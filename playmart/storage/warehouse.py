"""A Spark database of Parquet tables, loaded with the write-audit-publish pattern.

Rows are first written to a temporary directory that is invisible to readers. Publishing is a
single rename, so each load is atomic and its directory name is the durable commit record::

    <database location>/<table>.data/<version>/<load name>/part-*.parquet

Like a streaming checkpoint, this requires a file system with atomic directory renames. Each table
supports one writer at a time.
"""

from __future__ import annotations

import atexit
import hashlib
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.functions.text import extract_month_folder
from playmart.operators.constraints import conform_columns, first_violation
from playmart.operators.day_spans import DaySpans
from playmart.schemas import DATE, DIMENSIONS, INT, TEXT, Table, rejects_of, schema_of
from playmart.session import run_concurrently
from playmart.storage.folders import NO_SUCCESS_MARKER, Folder, OwnedFolder, escape_glob
from playmart.storage.scratch import scratch_location

log = logging.getLogger(__name__)

# Spark can skip Parquet row groups on DATE but not on TIMESTAMP_NTZ, so tables with a time column
# also store its date in their files. This column is not exposed in the table schema.
_DAY_COLUMN = "row_day"

# Hidden lineage columns for tables with ``keeps_origin`` set.
_ORIGIN_SCHEMA = schema_of(file_path=TEXT, load_no=INT)

# A bucketed version contains a marker directory named with this prefix and the bucket count.
_BUCKET_MARKER_PREFIX = "_buckets-"

# Versions written by this run, per table, and tables that it registered from existing files.
_owned_versions: dict[str, list[OwnedFolder]] = defaultdict(list)
_adopted: set[str] = set()

_DATABASE_NAME_PATTERN = re.compile(r"\w+", re.ASCII)
_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


class LoadRefused(Exception):
    """Raised when a strict load contains an invalid row. The target table is left unchanged."""


def new_load_name() -> str:
    return f"load-{uuid.uuid4().hex}"


def validate_load_name(load: str) -> None:
    """Raise ``ValueError`` unless the name is usable as a single, non-hidden directory name."""
    if not _LOAD_NAME_PATTERN.fullmatch(load):
        raise ValueError(f"a load name is letters, digits and inner '._-': {load!r}")


class Warehouse:
    """The target database. Tables are created on first use and can be queried with plain SQL.

    All state is persisted in the database directory, so a session without a metastore can recover
    its tables from the same ``location``. The dimensions are also exposed as the views ``users``,
    ``songs``, ``artists`` and ``time``, unless those names are taken.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not _DATABASE_NAME_PATTERN.fullmatch(database):
            raise ValueError(
                f"a database name is letters, digits and underscores: {database!r}"
            )
        requested_path = str(Folder.at(spark, location)) if location else None
        location_clause = (
            f"LOCATION {_quote_sql_literal(requested_path)}" if requested_path else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        self.spark = spark
        self.database = database
        self.root = Folder.at(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        if requested_path not in (None, str(self.root)):
            raise ValueError(f"database {database} already lies in {self.root}")
        self._opened: dict[Table, Folder] = {}
        for dimension in DIMENSIONS:
            if self._versions(dimension).exists():
                self.create(dimension)

    @classmethod
    def scratch(
        cls, spark: SparkSession, initial_data: Mapping[Table, DataFrame] | None = None
    ) -> Warehouse:
        """Create a temporary database, seeded with ``initial_data`` and dropped on exit."""
        name = f"playmart_{uuid.uuid4().hex}"
        warehouse = cls(spark, name, scratch_location(spark, "warehouse"))
        atexit.register(_drop_database, spark, name)
        run_concurrently(
            spark, lambda item: warehouse.replace(*item), (initial_data or {}).items()
        )
        return warehouse

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"`{self.database}`.`{table.name}`"

    def short_name_of(self, dimension: Table) -> str:
        """Return the qualified SQL name of the dimension's alias view."""
        return f"`{self.database}`.`{dimension.short_name}`"

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._folder(table)

    def exists(self, table: Table) -> bool:
        return self._versions(table).exists()

    def drop(self, table: Table) -> list[str]:
        """Drop the table and its data, if it exists, and ``expire`` its superseded versions.

        Spark deletes the files of a managed table. Without a metastore, files from an earlier run
        remain on storage as a superseded version.
        """
        if self.exists(table):
            # Add an empty latest version so old rows do not reappear if the table is recreated.
            self._add_version(table, self.root.new_subfolder("draft"))
        if self.name_of(table) in _adopted:
            self._unregister(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
        self._close(table)
        return self.expire(table)

    def expire(self, table: Table, keep: int = 1) -> list[str]:
        """Delete the versions written by this run, except for the latest ``keep``.

        Returns the paths of the remaining superseded versions. Other runs' files are never deleted.
        """
        owned = _owned_versions[self.name_of(table)]
        while len(owned) > keep:
            owned.pop(0).remove()
        versions = self._versions(table)
        latest = self.version(table)
        return [
            str(versions / n)
            for n in versions.names()
            if n.isdigit() and int(n) < latest
        ]

    def version(self, table: Table) -> int:
        """Return the current version number, which increases on every replace or drop."""
        return max(
            (int(n) for n in self._versions(table).names() if n.isdigit()), default=0
        )

    def refresh(self, table: Table) -> DataFrame:
        """Refresh and read the table, picking up writes by other processes since it was opened."""
        self._close(table)
        self.create(table)
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        self.create(table)
        return self.spark.table(self.name_of(table))

    def read_days(self, table: Table, days: DaySpans) -> DataFrame:
        """Read the rows whose time column falls within ``days``, skipping files for other days."""
        columns = [*table.schema, StructField(_DAY_COLUMN, DATE)]
        rows = self._read_files(self._folder(table), columns)
        return rows.filter(days.contain(_DAY_COLUMN)).drop(_DAY_COLUMN)

    def read_with_origin(self, table: Table, load: str | None = None) -> DataFrame:
        """Read the table or one load, with ``file_path`` and ``load_no`` if lineage is tracked."""
        folder = self._load_folder(table, load) if load else self._folder(table)
        return self._read_files(folder, [*table.schema, *_origin_columns(table)])

    def has_load(self, table: Table, load: str) -> bool:
        return self._load_folder(table, load).exists()

    def loads(self, table: Table) -> set[str]:
        """Return the names of the loads committed to the table."""
        return set(_list_loads(self._version(table)))

    def read_loads(self, table: Table, *loads: str) -> DataFrame:
        """Read the rows written by the given loads."""
        folders = [escape_glob(self._load_folder(table, load)) for load in loads]
        return self._reader().schema(table.schema).parquet(*folders)

    def read_newest_load(self, table: Table) -> DataFrame:
        return self.read_loads(table, *_list_loads(self._folder(table))[-1:])

    def buckets(self, table: Table) -> int:
        """Return the table's bucket count, or 0 if it is not bucketed."""
        markers = [
            name
            for name in self._version(table).names()
            if name.startswith(_BUCKET_MARKER_PREFIX)
        ]
        return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else 0

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load: str | None = None,
        *,
        strict: bool = False,
        in_place_of: Collection[str] = (),
    ) -> DataFrame:
        """Append the valid rows and return them as stored. Idempotent for a given ``load``.

        A row is invalid if it violates the table's required-column or width constraints, or already
        has a ``reason``. Invalid rows are written to the rejects table in the same pass.
        Existing rows and rejects from the source month folders in ``in_place_of`` are removed just
        before publishing. If the job stops between those two steps, the months are missing until
        they are reloaded.

        Raises:
            LoadRefused: If ``strict`` is set and any row is invalid.
        """
        load = load or new_load_name()
        if self.has_load(table, load):
            return self.read_loads(table, load)
        with self._draft() as temp_dir:
            self._write(
                table,
                _validate_rows(table, rows),
                temp_dir,
                self.buckets(table),
                "valid",
            )
            invalid_dir = temp_dir / "valid=false"
            rejects = rejects_of(table)
            if strict and invalid_dir.exists():
                self._publish(invalid_dir, rejects, new_load_name())
                raise LoadRefused(f"{table.name} refused {load}: see {rejects.name}")
            for target_table in (table, rejects) if in_place_of else ():
                self._take_out(target_table, in_place_of)
            if invalid_dir.exists():
                self._publish(invalid_dir, rejects, load)
            self._publish(temp_dir / "valid=true", table, load)
        return self.read_loads(table, load)

    def set_aside(self, table: Table, rows: DataFrame) -> None:
        """Append rows that already have a ``reason`` to the rejects table."""
        rejects = rejects_of(table)
        with self._draft() as temp_dir:
            self._write(
                rejects,
                rows.select(conform_columns(rejects, rows)),
                temp_dir / "rejects",
            )
            self._publish(temp_dir / "rejects", rejects, new_load_name())

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        load: str | None = None,
        *,
        buckets: int | None = None,
        daily_files: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be read from the table itself.

        The previous version stays visible until the new one is fully written. With a ``load`` name,
        the overwrite is idempotent. Without one, it is a rewrite and earlier loads remain marked as
        committed. The replaced files are retained for queries that are still reading them.

        Args:
            buckets: New bucket count, which also applies to subsequent writes.
            daily_files: Write separate files for each day.
        """
        if load and self.has_load(table, load):
            return self.read(table)
        self._refuse_mismatch(table)
        output_df = rows.select(_file_columns(table, rows))
        day_columns = {"on_day": F.col(_DAY_COLUMN)} if daily_files else {}
        previous_buckets = self.buckets(table)
        buckets = previous_buckets if buckets is None else buckets
        with self._draft() as temp_dir:
            version = temp_dir.new_subfolder("version")
            load_dir = version / (load or new_load_name())
            self._write(
                table,
                output_df.withColumns(day_columns),
                load_dir,
                buckets,
                *day_columns,
            )
            for committed_load in () if load else _list_loads(self._version(table)):
                (version / committed_load).create()
            if buckets:
                (version / f"{_BUCKET_MARKER_PREFIX}{buckets}").create()
            if buckets != previous_buckets:
                self._unregister(table)
            self._add_version(table, version)
        self._register(table, version)
        self.expire(table, keep=2)
        log.info("replaced the rows of %s", self.name_of(table))
        return self.read(table)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Save a derived table as ``name``, overwriting any previous contents."""
        schema = StructType(
            [StructField(column.name, column.dataType) for column in rows.schema]
        )
        return self.replace(Table(name, schema), rows)

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.create(table)
        rows.select(conform_columns(table, rows)).write.insertInto(
            self.name_of(table), overwrite=True
        )
        self.spark.catalog.refreshTable(self.name_of(table))

    def partitions(self, table: Table) -> set[str]:
        """Return the partition values, as strings, of a table with a single partition column."""
        self.create(table)
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name_of(table)}"
        ).collect()
        return {unquote(row.partition.partition("=")[2]) for row in partition_rows}

    def drop_partitions(self, table: Table, values: Iterable[object]) -> None:
        """Drop the given partitions, if they exist, from a table with a single partition column."""
        (column,) = table.partitioned_by
        partitions = ", ".join(
            f"PARTITION (`{column}` = {_quote_sql_literal(value)})" for value in values
        )
        if partitions:
            self.create(table)
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} DROP IF EXISTS {partitions}"
            )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _read_files(self, folder: Folder, columns: list[StructField]) -> DataFrame:
        return self._reader().schema(StructType(columns)).parquet(escape_glob(folder))

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        folder: Folder,
        buckets: int = 0,
        *partition_by: str,
    ) -> None:
        """Write sorted Parquet files, partitioned by the ``partition_by`` columns."""
        if table.keeps_origin:
            rows = rows.withColumn("month", F.md5(extract_month_folder("file_path")))
            partition_by = (*partition_by, "month")
        if not buckets:
            sort_columns = [*partition_by, *table.sort_key]
            writer = (
                rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
            ).write
            writer.options(**NO_SUCCESS_MARKER).parquet(
                str(folder), "append", list(partition_by)
            )
            return
        # Spark only supports bucketed writes to tables, so use an external table whose files
        # survive the drop. Oversized buckets are split across tasks, each writing a sorted file.
        temp_table = f"`{self.database}`.draft_{uuid.uuid4().hex}"
        bucketed_df = rows.withColumn(
            "_bucket", F.pmod(F.hash(table.key), F.lit(buckets))
        )
        writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
        writer = writer.bucketBy(buckets, table.key).sortBy(*table.sort_key)
        writer.saveAsTable(
            temp_table, "parquet", partitionBy=list(partition_by), path=str(folder)
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _take_out(self, table: Table, months: Collection[str]) -> None:
        """Soft-delete source months by moving their files to a hidden directory in the version."""
        version = self._folder(table)
        partition_names = {
            f"month={hashlib.md5(month.encode()).hexdigest()}" for month in months
        }
        for load in _list_loads(version):
            for name in partition_names.intersection((version / load).names()):
                (version / load / name).rename(version / "_replaced" / load / name)
        self.spark.catalog.refreshTable(self.name_of(table))

    @contextmanager
    def _draft(self) -> Iterator[Folder]:
        temp_dir = self.root.new_subfolder("draft")
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def _publish(self, source_dir: Folder, table: Table, load: str) -> None:
        if not self.has_load(table, load):
            source_dir.create()
            source_dir.rename(self._load_folder(table, load))
            self.spark.catalog.refreshTable(self.name_of(table))
            log.info("appended %s to %s", load, self.name_of(table))

    def _versions(self, table: Table) -> Folder:
        return self.root / f"{table.name}.data"

    def _version(self, table: Table) -> Folder:
        return self._versions(table) / str(self.version(table))

    def _add_version(self, table: Table, source_dir: OwnedFolder) -> None:
        source_dir.rename(self._versions(table) / str(self.version(table) + 1))
        _owned_versions[self.name_of(table)].append(source_dir)

    def _load_folder(self, table: Table, load: str) -> Folder:
        validate_load_name(load)
        return self._folder(table) / load

    def _folder(self, table: Table) -> Folder:
        if table not in self._opened:
            self._refuse_mismatch(table)
            if not self._version(table).exists():
                self._add_version(table, self.root.new_subfolder("draft"))
            self._register(table, self._version(table))
        return self._opened[table]

    def _close(self, table: Table) -> None:
        for open_table in list(self._opened):
            if open_table.name == table.name:
                del self._opened[open_table]

    def _unregister(self, table: Table) -> None:
        """Remove the table from the catalog without deleting its files."""
        name = self.name_of(table)
        if self.spark.catalog.tableExists(name):
            with self._draft() as empty_dir:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(empty_dir)}"
                )
                self.spark.sql(f"DROP TABLE {name}")
        _adopted.discard(name)

    def _register(self, table: Table, version: Folder) -> None:
        """Point the catalog at a version. The table is managed, so dropping it deletes its data."""
        name = self.name_of(table)
        columns = ", ".join(
            f"`{c.name}` {c.dataType.simpleString()}" for c in table.schema
        )
        if table.partitioned_by:
            partition_by = ", ".join(f"`{column}`" for column in table.partitioned_by)
            layout = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_by})"
        else:
            layout = "OPTIONS (recursiveFileLookup 'true')"
        was_registered = self.spark.catalog.tableExists(name)
        if not was_registered:
            if buckets := self.buckets(table):
                sort_by = ", ".join(table.sort_key)
                layout += f" CLUSTERED BY ({table.key}) SORTED BY ({sort_by}) INTO {buckets} BUCKETS"
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout}")
            if str(version) not in map(str, _owned_versions[name]):
                _adopted.add(name)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(version)}")
        if table in DIMENSIONS and table not in self._opened:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.short_name_of(table)} AS TABLE {name}"
            )
        if table.partitioned_by and not was_registered and version.names():
            self.spark.catalog.recoverPartitions(name)
        self._opened[table] = version

    def _refuse_mismatch(self, table: Table) -> None:
        """Raise if an existing table is not a warehouse table or has conflicting column types."""
        name = self.name_of(table)
        version = self._version(table)
        if not self.spark.catalog.tableExists(name):
            stored_types = self._types_in_files(version) if version.names() else {}
        elif version.exists():
            stored_types = dict(self.spark.table(name).dtypes)
        else:
            raise ValueError(
                f"{name} was not created as a warehouse table; drop it first"
            )
        for column in table.schema:
            if stored_types.get(column.name) not in (
                None,
                column.dataType.simpleString(),
            ):
                raise ValueError(
                    f"{name} already stores {column.name} as {stored_types[column.name]}"
                )

    def _types_in_files(self, version: Folder) -> dict[str, str]:
        try:
            return dict(self._reader().parquet(escape_glob(version)).dtypes)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return {}
            raise


def _drop_database(spark: SparkSession, name: str) -> None:
    """Drop a scratch database, unless its Spark session has already stopped."""
    if spark.sparkContext._jsc is None:
        return
    with suppress(Py4JError, PySparkException, ConnectionError):
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _list_loads(version: Folder) -> list[str]:
    return [name for name in version.names() if not name.startswith("_")]


def _origin_columns(table: Table) -> list[StructField]:
    return [
        field
        for field in _ORIGIN_SCHEMA
        if table.keeps_origin and "file_path" not in table.columns
    ]


def _file_columns(table: Table, rows: DataFrame) -> list[Column]:
    day_columns = (
        [F.to_date(table.time_column).alias(_DAY_COLUMN)] if table.time_column else []
    )
    lineage_columns = [
        (F.col(c.name) if c.name in rows.columns else F.lit(None))
        .cast(c.dataType)
        .alias(c.name)
        for c in _origin_columns(table)
    ]
    return [*conform_columns(table, rows), *day_columns, *lineage_columns]


def _validate_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Select the table's columns, plus a ``valid`` flag and rejection details for invalid rows."""
    columns = _file_columns(table, rows)
    existing_reason = F.col("reason") if "reason" in rows.columns else F.lit(None)
    validated_df = rows.withColumn(
        "reason", F.coalesce(existing_reason, first_violation(table))
    )
    is_valid = F.isnull("reason")
    stored_columns = {
        *table.columns,
        *(column.name for column in _origin_columns(table)),
    }
    reject_columns = [
        F.when(~is_valid, F.col(name)).alias(name)
        for name in rejects_of(table).columns
        if name in validated_df.columns and name not in stored_columns
    ]
    return validated_df.select(*columns, *reject_columns, is_valid.alias("valid"))
