"""End-to-end ETL pipeline: reset, staging, the four dimensions and finally the fact table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.constraints import first_violation
from playmart.operators.joins import union_by_name
from playmart.operators.keys import SurrogateKeyGenerator
from playmart.plans import dimensions, facts, staging
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table, rejects_of
from playmart.session import run_concurrently
from playmart.sources.files import (
    records_from_file_table,
    records_from_line_table,
    read_lines,
    read_whole_files,
)
from playmart.sources.json_paths import PathList
from playmart.storage.folders import Folder
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse, validate_load_name, new_load_name
from playmart.streaming.batches import retire_streams


@dataclass(frozen=True)
class Delivery:
    """A batch of raw JSON input.

    Attributes:
        log_folder: Folder of activity logs in JSON Lines format, read recursively.
        song_folder: Folder of song files with one JSON object each, read recursively.
        log_paths: The JSON path of each staged event column within a log line.
        name: Idempotency key. Each table is loaded once per name, so rerunning with the same
            name resumes an interrupted load and is otherwise a no-op. If omitted, the delivery
            is identified by its folders and the count and size of their files.
        packed: Whether the folders hold the file contents as Parquet tables with the ``log_lines``
            and ``song_files`` schemas. This avoids listing and opening millions of small files.
    """

    log_folder: str
    song_folder: str
    log_paths: PathList
    name: str | None = None
    packed: bool = False

    def __post_init__(self) -> None:
        if self.name is not None:
            validate_load_name(self.name)
        column_count = len(schemas.STAGING_EVENTS.columns)
        if len(self.log_paths) != column_count:
            raise ValueError(
                f"the logs need {column_count} paths, not {len(self.log_paths)}"
            )

    def load_name(self, warehouse: Warehouse) -> str:
        """Return the load name. An incomplete load from the same folders is resumed first."""
        if self.name is not None:
            return self.name
        folders = self.folders(warehouse.spark)
        prefix = f"delivery-{_digest(map(str, folders))}-"
        started_loads = set().union(*map(warehouse.loads, warehouse_tables()[:2]))
        incomplete = {
            n for n in started_loads if n.startswith(prefix)
        } - warehouse.loads(SONGPLAYS)
        return min(incomplete, default="") or prefix + _digest(
            folder.summary() for folder in folders
        )

    def folders(self, spark: SparkSession) -> list[Folder]:
        folders = [
            Folder.at(spark, location)
            for location in (self.log_folder, self.song_folder)
        ]
        for folder in folders:
            if not folder.exists():
                raise ValueError(f"no such folder: {folder}")
        return folders

    def log_records(self, spark: SparkSession) -> DataFrame:
        if self.packed:
            return records_from_line_table(spark.read.parquet(self.log_folder))
        return read_lines(spark, self.log_folder)

    def song_records(self, spark: SparkSession) -> DataFrame:
        if self.packed:
            return records_from_file_table(spark.read.parquet(self.song_folder))
        return read_whole_files(spark, self.song_folder)


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a delivery.

    Attributes:
        decimals: Decimal scale of lengths, durations and coordinates. With 0, plays match songs
            on whole seconds. A warehouse keeps the scale from its last reset.
        strict: Fail at a table with a malformed record or invalid row instead of quarantining it.
        skip_stored_plays: Skip plays that are already in the fact table. Otherwise every load
            appends the plays of all staged events, old and new.
        new_rows_only: Load the star schema incrementally from this delivery's staged rows only.
            Older events then need a backfill to match the delivery's new songs.
        stop_after: The name of the last table to load, for partial loads.
    """

    decimals: int = 0
    strict: bool = False
    skip_stored_plays: bool = False
    new_rows_only: bool = False
    stop_after: str | None = None


def warehouse_tables(decimals: int = 0) -> tuple[Table, ...]:
    """Return the seven warehouse tables in load order."""
    return (
        schemas.staging_events(decimals),
        schemas.staging_songs(decimals),
        *schemas.STAR_TABLES,
    )


def reset(warehouse: Warehouse, decimals: int = 0) -> list[str]:
    """Drop the seven warehouse tables and their rejects, then recreate the tables empty.

    Previously started streams are invalidated, since they would double-count restaged events.
    Returns the folders that still contain data written to these tables by earlier runs.
    """

    def recreate(table: Table) -> list[str]:
        leftover_folders = warehouse.drop(rejects_of(table)) + warehouse.drop(table)
        warehouse.create(table)
        return leftover_folders

    retire_streams(warehouse)
    return sum(
        run_concurrently(warehouse.spark, recreate, warehouse_tables(decimals)), []
    )


def rebuild(
    warehouse: Warehouse, delivery: Delivery, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Reset the warehouse, load one delivery and return the fact table.

    Arguments are validated before the reset so that a typo does not cause data loss.
    """
    _tables_to_load(options)
    delivery.folders(warehouse.spark)
    reset(warehouse, options.decimals)
    load_delivery(warehouse, delivery, options)
    return warehouse.read(SONGPLAYS)


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, options: LoadOptions = LoadOptions()
) -> list[str]:
    """Stage a delivery, then load the star schema from the staged rows.

    Independent tables load concurrently, and tables that have already loaded the delivery are
    skipped. Returns the names of the tables loaded by this call.
    """
    spark = warehouse.spark
    load = delivery.load_name(warehouse)
    decimals = options.decimals
    events_table, songs_table = warehouse_tables(decimals)[:2]
    staging_kwargs = {"decimals": decimals, "strict": options.strict}
    steps = {
        events_table: lambda: staging.stage_logs(
            warehouse,
            delivery.log_records(spark),
            delivery.log_paths,
            load,
            **staging_kwargs,
        ),
        songs_table: lambda: staging.stage_songs(
            warehouse, delivery.song_records(spark), load, **staging_kwargs
        ),
    }
    return _run_pending_steps(warehouse, steps, load, options) + load_star_schema(
        warehouse, load, options
    )


def load_star_schema(
    warehouse: Warehouse, load: str | None = None, options: LoadOptions = LoadOptions()
) -> list[str]:
    """Load the four dimensions and then the fact table from staging, however it was populated.

    Returns the names of the tables loaded by this call, skipping any that already have ``load``.
    """
    load = load or new_load_name()
    events_table, songs_table = warehouse_tables(options.decimals)[:2]

    def run_job(
        job: Callable[..., DataFrame], *inputs: object, **kwargs: object
    ) -> DataFrame:
        return job(warehouse, *inputs, load, strict=options.strict, **kwargs)

    def read_staged(table: Table) -> DataFrame:
        return (
            warehouse.read_loads(table, load)
            if options.new_rows_only
            else warehouse.read(table)
        )

    def load_fact() -> DataFrame:
        inputs = (
            read_staged(events_table),
            warehouse.read(SONGS),
            warehouse.read(ARTISTS),
        )
        return run_job(
            facts.load_songplays, *inputs, skip_stored=options.skip_stored_plays
        )

    steps = {
        USERS: lambda: run_job(dimensions.load_users, read_staged(events_table)),
        SONGS: lambda: run_job(dimensions.load_songs, read_staged(songs_table)),
        ARTISTS: lambda: run_job(dimensions.load_artists, read_staged(songs_table)),
        TIME: lambda: run_job(dimensions.load_time, read_staged(events_table)),
    }
    loaded = _run_pending_steps(warehouse, steps, load, options)
    return loaded + _run_pending_steps(warehouse, {SONGPLAYS: load_fact}, load, options)


def _run_pending_steps(
    warehouse: Warehouse,
    steps: Mapping[Table, Callable],
    load: str,
    options: LoadOptions,
) -> list[str]:
    requested = [table for table in _tables_to_load(options) if table in steps]
    pending = [table for table in requested if not warehouse.has_load(table, load)]
    run_concurrently(warehouse.spark, lambda table: steps[table](), pending)
    return [table.name for table in pending]


def run_strict_inserts(
    warehouse: Warehouse, events: DataFrame, staged_songs: DataFrame
) -> DataFrame:
    """Attempt the five star schema inserts, each all-or-nothing and against the current snapshot.

    One invalid row rejects its table's entire insert, but does not stop the other four. Returns one
    row per table with candidate and invalid row counts, the outcome and the resulting row count.
    """
    plays = facts.build_songplays(
        events, warehouse.read(SONGS), warehouse.read(ARTISTS)
    )
    dimension_dfs = {
        USERS: dimensions.build_users(events),
        SONGS: dimensions.build_songs(staged_songs),
        ARTISTS: dimensions.build_artists(staged_songs),
        TIME: dimensions.build_time(events),
    }
    inserts = {
        t: dimensions.select_strict_insert_rows(warehouse, t, df)
        for t, df in dimension_dfs.items()
    }
    inserts[SONGPLAYS] = SurrogateKeyGenerator(SONGPLAYS.key).number(
        plays, warehouse.read(SONGPLAYS)
    )
    # Materialize all candidates before any insert modifies a table that another one reads.
    candidates = dict(
        zip(inserts, run_concurrently(warehouse.spark, materialize, inserts.values()))
    )

    def try_insert(table: Table) -> DataFrame:
        validated = candidates[table].withColumn("reason", first_violation(table))
        invalid_rows = validated.filter(F.isnotnull("reason"))
        accepted = invalid_rows.isEmpty()
        if accepted:
            warehouse.append(table, validated)
        else:
            warehouse.set_aside(table, invalid_rows)
        return validated.select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("candidate_rows"),
            F.count("reason").alias("offending_rows"),
            F.lit(accepted).alias("accepted"),
            F.lit(warehouse.read(table).count()).cast("bigint").alias("rows_after"),
        )

    return union_by_name(run_concurrently(warehouse.spark, try_insert, candidates))


def count_table_rows(warehouse: Warehouse, tables: Iterable[Table]) -> dict[str, int]:
    """Return the current row count of each table, keyed by table name."""
    counts = run_concurrently(
        warehouse.spark, lambda t: (t.name, warehouse.read(t).count()), tables
    )
    return dict(counts)


def describe_tables(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return one row per column of each table's stored schema, with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        columns = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
            )
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(table.name).alias("table_name"),
            F.inline(F.array(*columns)),
            "row_count",
        )

    return union_by_name(map(describe_table, tables))


def _tables_to_load(options: LoadOptions) -> tuple[Table, ...]:
    tables = warehouse_tables(options.decimals)
    stop_after = options.stop_after
    names = [table.name for table in tables]
    if stop_after is None:
        return tables
    if stop_after not in names:
        raise ValueError(f"cannot stop after {stop_after!r}; the tables are {names}")
    return tables[: names.index(stop_after) + 1]


def _digest(values: Iterable[object]) -> str:
    return hashlib.sha256(repr(list(values)).encode()).hexdigest()[:16]
