"""Command-line interface. Run with ``python -m playmart <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.plans import (
    erasure,
    etl,
    facts,
    maintenance,
    profiles,
    repairs,
    song_merges,
    staging,
    summaries,
)
from playmart.schemas import SONGPLAYS, Table
from playmart.session import build_session, run_concurrently
from playmart.sources.files import read_numbered_lines, stream_lines
from playmart.sources.json_paths import read_path_file
from playmart.sources.tables import Tables
from playmart.storage import layout
from playmart.storage.warehouse import LoadRefused, Warehouse
from playmart.streaming import activity, attribution, loads, visits
from playmart.streaming.profiles import track_profiles

QUERY_PACKAGES = (
    "plans",
    "quality",
    "matching",
    "reports",
    "discovery",
    "learning",
    "streaming",
)

# Rewrite tasks take only the warehouse; the other maintenance tasks also read the staging tables.
REWRITE_TASKS = {
    "compact-plays": maintenance.compact_songplays,
    "sort-plays": lambda target: layout.write_sorted(
        target, SONGPLAYS, target.read(SONGPLAYS)
    ),
    "merge-songs": song_merges.merge_duplicate_songs,
    "refresh-totals": summaries.refresh_daily_song_totals,
}
MAINTENANCE_TASKS = (
    "load-star",
    "upsert-users",
    "backfill-plays",
    "restore-parents",
    *REWRITE_TASKS,
)

EVENT_STREAMS = {
    "songplays": loads.extend_songplays,
    "time": loads.extend_time,
    "profiles": track_profiles,
    "hourly": activity.count_hourly_activity,
    "trending": activity.chart_trending_songs,
    "visits": visits.track_visits,
    "adverts": attribution.link_adverts_to_upgrades,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid input or a rejected load exits with an error message and status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except (LoadRefused, ValueError) as error:
        raise SystemExit(f"playmart: {error}") from error


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"playmart.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _reset(options: argparse.Namespace) -> None:
    """Drop and recreate the seven warehouse tables."""
    _print_stale_folders(etl.reset(_warehouse(options), options.decimals))


def _rebuild(options: argparse.Namespace) -> None:
    """Reset the warehouse and load a delivery of JSON files into it."""
    warehouse = _warehouse(options)
    etl.rebuild(
        warehouse, _build_delivery(warehouse, options), _build_load_options(options)
    )
    _print_row_counts(warehouse, options)


def _load(options: argparse.Namespace) -> None:
    """Load a delivery incrementally, or resume its interrupted load."""
    warehouse = _warehouse(options)
    etl.load_delivery(
        warehouse, _build_delivery(warehouse, options), _build_load_options(options)
    )
    _print_row_counts(warehouse, options)


def _import(options: argparse.Namespace) -> None:
    """Overwrite the seven warehouse tables from a directory of Parquet exports."""
    warehouse = _warehouse(options)
    exports = Tables(warehouse.spark, options.exports)
    source_dfs = {
        table: exports.read(table) for table in etl.warehouse_tables(options.decimals)
    }

    def write_table(table: Table) -> None:
        if table.time_column:
            layout.write_by_day(warehouse, table, source_dfs[table])
        else:
            warehouse.replace(table, source_dfs[table])

    run_concurrently(warehouse.spark, write_table, source_dfs)
    _print_row_counts(warehouse, options)


def _cluster(options: argparse.Namespace) -> None:
    """Bucket the four dimension tables by key. Later loads preserve the bucketing."""
    maintenance.bucket_dimensions(_warehouse(options), options.buckets)


def _repair(options: argparse.Namespace) -> None:
    """Stage repaired records and remove them from the rejects."""
    warehouse = _warehouse(options)
    paths = read_path_file(warehouse.spark, options.log_paths)
    repaired_df = warehouse.spark.read.parquet(options.repairs)
    report = repairs.replay_repairs(
        warehouse, repaired_df, paths, decimals=options.decimals
    )
    report.groupBy("source", "outcome").count().orderBy("source", "outcome").show()


def _erase(options: argparse.Namespace) -> None:
    """Erase the listed or cancelled users from the staging, fact and users tables."""
    warehouse = _warehouse(options)
    if options.users:
        users = warehouse.spark.read.parquet(options.users)
    else:
        users = erasure.find_cancelled_users(
            warehouse.read(schemas.staging_events(options.decimals))
        )
    _print_stale_folders(
        erasure.erase_users(warehouse, users, decimals=options.decimals)
    )


def _stage_months(options: argparse.Namespace) -> None:
    """Stage monthly log directories, overwriting rows previously staged from them."""
    warehouse = _warehouse(options)
    paths = read_path_file(warehouse.spark, options.log_paths)
    staging.stage_log_months(
        warehouse,
        options.logs,
        paths,
        options.load_no,
        options.prefix,
        decimals=options.decimals,
    )


def _stage_clean_files(options: argparse.Namespace) -> None:
    """Stage only log files with no invalid lines, and show the rejected files."""
    warehouse = _warehouse(options)
    records = read_numbered_lines(warehouse.spark, options.logs)
    paths = read_path_file(warehouse.spark, options.log_paths)
    file_report = staging.stage_clean_log_files(
        warehouse, records, paths, decimals=options.decimals
    )
    warehouse.save("log_file_verdicts", file_report).filter("NOT loaded").show(
        truncate=False
    )


def _maintain(options: argparse.Namespace) -> None:
    """Load or repair the star schema from staging, rewrite the fact table or refresh its totals."""
    warehouse = _warehouse(options)
    events = warehouse.read(schemas.staging_events(options.decimals))
    staged_songs = warehouse.read(schemas.staging_songs(options.decimals))
    if options.job == "load-star":
        load_options = etl.LoadOptions(
            decimals=options.decimals, skip_stored_plays=True
        )
        etl.load_star_schema(warehouse, options.name, load_options)
    elif options.job == "upsert-users":
        profiles.upsert_users(warehouse, events)
    elif options.job == "backfill-plays":
        facts.backfill_plays(warehouse, events, staged_songs, options.name)
    elif options.job == "restore-parents":
        maintenance.restore_missing_parents(warehouse, events, staged_songs)
    else:
        REWRITE_TASKS[options.job](warehouse)
    _print_row_counts(warehouse, options)


def _stream_logs(options: argparse.Namespace) -> None:
    """Stream log files into staging as they arrive in a directory."""
    warehouse = _warehouse(options)
    loads.stage_logs(
        warehouse,
        stream_lines(warehouse.spark, options.logs),
        read_path_file(warehouse.spark, options.log_paths),
        decimals=options.decimals,
        interval=options.interval,
    ).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from staged events."""
    warehouse = _warehouse(options)
    staging_table = schemas.staging_events(options.decimals)
    warehouse.create(staging_table)
    events = Tables(warehouse.spark, warehouse.database).stream(staging_table)
    EVENT_STREAMS[options.job](
        warehouse, events, interval=options.interval
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a database or Parquet export directory without modifying the source."""
    queries = discover_queries()
    if options.name not in queries:
        raise ValueError(f"there is no query {options.name!r}; see the list command")
    spark = build_session()
    if options.location:
        warehouse = Warehouse(spark, options.source, options.location)
        run_concurrently(
            spark, warehouse.create, etl.warehouse_tables(options.decimals)
        )
    result = queries[options.name](spark, options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:<30}{_get_doc_summary(query)}")


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.database, options.location)


def _build_delivery(warehouse: Warehouse, options: argparse.Namespace) -> etl.Delivery:
    paths = read_path_file(warehouse.spark, options.log_paths)
    return etl.Delivery(
        options.logs, options.songs, paths, options.name, options.packed
    )


def _build_load_options(options: argparse.Namespace) -> etl.LoadOptions:
    return etl.LoadOptions(
        decimals=options.decimals,
        strict=options.strict,
        skip_stored_plays=options.skip_stored_plays,
        new_rows_only=options.new_rows_only,
        stop_after=options.stop_after,
    )


def _print_row_counts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    for name, count in etl.count_table_rows(
        warehouse, etl.warehouse_tables(options.decimals)
    ).items():
        print(f"{name:<16}{count:>14,}")


def _print_stale_folders(folders: Sequence[str]) -> None:
    if folders:
        print(
            "Earlier runs left removed rows in these folders, which can now be deleted:"
        )
        print("\n".join(folders))


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    common_args, db_args, log_args, delivery_args, trigger_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    db_args.add_argument("--database", required=True, help="the target database")
    common_args.add_argument(
        "--location", help="the database's folder; needed without a metastore"
    )
    common_args.add_argument(
        "--decimals", type=int, default=0, help="places kept of staged numbers"
    )
    log_args.add_argument("--logs", required=True, help="the folder of activity logs")
    log_args.add_argument(
        "--log-paths", required=True, help="the JSON file with the logs' path list"
    )
    delivery_args.add_argument(
        "--songs", required=True, help="the folder of song files"
    )
    delivery_args.add_argument(
        "--name", help="the delivery's name; a table takes each name once"
    )
    delivery_args.add_argument(
        "--strict", action="store_true", help="fail on a bad record or row"
    )
    delivery_args.add_argument(
        "--skip-stored-plays", action="store_true", help="store no play twice"
    )
    delivery_args.add_argument(
        "--new-rows-only", action="store_true", help="skip older staged rows"
    )
    delivery_args.add_argument(
        "--packed", action="store_true", help="the texts are in Parquet tables"
    )
    delivery_args.add_argument(
        "--stop-after", metavar="TABLE", help="the last table to load"
    )
    trigger_args.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or such"
    )

    parser = argparse.ArgumentParser(
        prog="playmart", description="A music listening warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("reset", _reset, db_args, common_args)
    add_command("rebuild", _rebuild, db_args, common_args, log_args, delivery_args)
    add_command("load", _load, db_args, common_args, log_args, delivery_args)
    add_command("import", _import, db_args, common_args).add_argument(
        "exports", help="the folder to read"
    )
    cluster = add_command("cluster", _cluster, db_args, common_args)
    cluster.add_argument(
        "--buckets", type=int, required=True, help="the buckets per dimension"
    )
    repair = add_command("repair", _repair, db_args, common_args)
    repair.add_argument("repairs", help="a Parquet table shaped like repaired_records")
    repair.add_argument(
        "--log-paths", required=True, help="the JSON file with the logs' path list"
    )
    erase_group = add_command(
        "erase", _erase, db_args, common_args
    ).add_mutually_exclusive_group(required=True)
    erase_group.add_argument("--users", help="a Parquet table with the column user_id")
    erase_group.add_argument(
        "--cancelled", action="store_true", help="all who closed their account"
    )
    stage_months = add_command(
        "stage-months", _stage_months, db_args, common_args, log_args
    )
    stage_months.add_argument(
        "--prefix", default="", help="the subfolder to load, such as 2025/02"
    )
    stage_months.add_argument(
        "--load-no", type=int, required=True, help="the number to mark rows with"
    )
    add_command("stage-clean-files", _stage_clean_files, db_args, common_args, log_args)
    maintain = add_command("maintain", _maintain, db_args, common_args)
    maintain.add_argument("job", choices=MAINTENANCE_TASKS)
    maintain.add_argument(
        "--name", help="a load's or backfill's name, to finish it after a stop"
    )
    add_command(
        "stream-logs", _stream_logs, db_args, common_args, log_args, trigger_args
    )
    stream = add_command("stream", _stream, db_args, common_args, trigger_args)
    stream.add_argument("job", choices=EVENT_STREAMS)
    query = add_command("query", _query, common_args)
    query.add_argument("name", help="one of the names that the list command prints")
    query.add_argument(
        "source", help="a database, or a folder of <table>.parquet exports"
    )
    query.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    add_command("list", _list)
    return parser
