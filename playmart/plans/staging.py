"""Load raw JSON records into typed staging tables, so JSON is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.functions.text import extract_month_folder
from playmart.operators.joins import lookup_join
from playmart.schemas import TEXT, Table, rejects_of, schema_of
from playmart.sources.files import read_lines
from playmart.sources.json_paths import PathList, paths_by_name
from playmart.sources.json_records import MALFORMED, parse_records
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse, new_load_name


def stage_logs(
    warehouse: Warehouse,
    records: DataFrame,
    paths: PathList,
    load: str | None = None,
    *,
    decimals: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Parse log lines by JSON path and append them to staging, quarantining invalid lines."""
    table = schemas.staging_events(decimals)
    return warehouse.append(
        table, parse_records(records, table.schema, paths), load, strict=strict
    )


def stage_songs(
    warehouse: Warehouse,
    records: DataFrame,
    load: str | None = None,
    *,
    decimals: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Parse song files by field name and append them to staging, quarantining invalid files."""
    table = schemas.staging_songs(decimals)
    parsed = parse_records(records, table.schema, paths_by_name(table.schema))
    return warehouse.append(table, parsed, load, strict=strict)


def stage_json_paths(
    warehouse: Warehouse,
    table_name: str,
    records: DataFrame,
    schema: StructType,
    paths: PathList,
) -> DataFrame:
    """Extract values by JSON path and append them to ``table_name`` with their source file path.

    Every well-formed object produces a row. Values that do not fit the column type become null.
    """
    table = Table(table_name, StructType([*schema_of(file_path=TEXT), *schema]))
    parsed = parse_records(records, schema, paths)
    malformed_reason = F.when(F.col("reason") == MALFORMED, MALFORMED)
    return warehouse.append(table, parsed.withColumn("reason", malformed_reason))


def stage_clean_log_files(
    warehouse: Warehouse, records: DataFrame, paths: PathList, *, decimals: int = 0
) -> DataFrame:
    """Append log files to staging, rejecting an entire file if any of its lines is invalid.

    Requires line numbers. Returns one row per file: whether it was ``loaded``, its
    ``first_bad_line``, and ``rows_staged`` as counted in the table. Nothing is stored for a
    rejected file; load its month to recover the valid lines.
    """
    table = schemas.staging_events(decimals)
    lines = materialize(parse_records(records, table.schema, paths).drop("raw_text"))
    rejected_files = materialize(
        lines.filter(F.isnotnull("reason"))
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    load = new_load_name()
    warehouse.append(
        table, lookup_join(lines, rejected_files, "file_path", "left_anti"), load
    )
    staged = warehouse.read_with_origin(table, load)
    file_statuses = lookup_join(
        records.select("file_path").distinct(), rejected_files, "file_path"
    )
    return lookup_join(
        file_statuses, staged.groupBy("file_path").count(), "file_path"
    ).select(
        "file_path",
        F.isnull("first_bad_line").alias("loaded"),
        "first_bad_line",
        F.coalesce("count", F.lit(0)).alias("rows_staged"),
    )


def stage_log_months(
    warehouse: Warehouse,
    folder: str,
    paths: PathList,
    load_no: int,
    prefix: str = "",
    *,
    decimals: int = 0,
) -> None:
    """Overwrite the staged events and rejects for the month folders under ``prefix``.

    ``prefix`` is a subfolder of ``folder``, such as ``log_data/2025/02/``; omit it for a full
    load. Only files under it are listed and read, and other months are not rewritten. Rows staged
    from files are replaced regardless of staging method; imported rows belong to no month.
    """
    table, prefix = schemas.staging_events(decimals), (
        f"{prefix.rstrip('/')}/" if prefix else ""
    )
    records = read_lines(warehouse.spark, folder, prefix)
    existing_files = warehouse.read_with_origin(table).select("file_path")
    existing_files = existing_files.union(
        warehouse.read(rejects_of(table)).select("file_path")
    )
    months = _collect_month_folders(
        existing_files.filter(F.col("file_path").startswith(prefix))
    )
    if not all(
        month.startswith(prefix)
        for month in months | _collect_month_folders(records.limit(1))
    ):
        raise ValueError(f"{prefix} is only a part of a month folder")
    parsed = parse_records(records, table.schema, paths).withColumn(
        "load_no", F.lit(load_no)
    )
    warehouse.append(table, parsed, in_place_of=months)


def summarize_staged_files(events_with_origin: DataFrame) -> DataFrame:
    """Return the row count, distinct user count and time range per staged file and load."""
    return events_with_origin.groupBy("file_path", "load_no").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _collect_month_folders(df: DataFrame) -> set[str]:
    months = (
        df.select("file_path")
        .distinct()
        .select(extract_month_folder("file_path"))
        .distinct()
    )
    return {month for (month,) in months.collect()}
