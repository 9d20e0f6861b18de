"""Data quality checks on raw JSON files: rejected records, unmapped keys and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.instants import utc_day
from playmart.schemas import REJECTED_RECORD_SCHEMA, STAGING_EVENTS
from playmart.sources.json_paths import PathList
from playmart.sources.json_records import parse_records, top_level_entries
from playmart.storage.scratch import materialize

# Matches a date prefix in a file name. Year 0000 is invalid.
_FILE_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def rejected_records(
    records: DataFrame, schema: StructType, json_paths: PathList
) -> DataFrame:
    """Return the records rejected by staging, with their location, reason and raw text."""
    parsed = parse_records(records, schema, json_paths)
    return parsed.filter(F.isnotnull("reason")).select(
        REJECTED_RECORD_SCHEMA.fieldNames()
    )


def profile_json_keys(records: DataFrame, is_mapped: Column) -> DataFrame:
    """Count the valid JSON objects in which each top-level key is present, null or absent.

    ``is_mapped`` indicates whether loads read a ``json_key``. Unmapped keys are silently ignored.
    """
    entries = F.map_entries(top_level_entries(F.col("raw_text")))
    # Add a null-key sentinel to each object; its count is the total number of objects.
    sentinel = F.array(F.lit(None).cast("struct<key:string,value:string>"))
    counts = materialize(
        records.select(F.inline(F.concat(entries, sentinel)))
        .groupBy(F.col("key").alias("json_key"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("value")).alias("null_values"),
        )
    )
    object_count = counts.filter(F.isnull("json_key")).select("records").scalar()
    return counts.filter(F.isnotnull("json_key")).withColumns(
        {"absent": object_count - F.col("records"), "mapped": is_mapped}
    )


def file_date(path_col: str) -> Column:
    """Parse the date prefix of a file name, returning null if it is missing or invalid."""
    file_name = F.substring_index(path_col, "/", -1)
    return F.regexp_substr(file_name, F.lit(_FILE_DATE_PATTERN)).try_cast("date")


def compute_arrival_delays(records: DataFrame, json_paths: PathList) -> DataFrame:
    """Count valid log records by file date and by days between the event and that date."""
    staged = parse_records(records, STAGING_EVENTS.schema, json_paths).filter(
        F.isnull("reason")
    )
    delays = (
        staged.groupBy("file_path", utc_day("ts").alias("event_date"))
        .count()
        .withColumn("file_date", file_date("file_path"))
        .groupBy("file_date", F.datediff("file_date", "event_date").alias("days_late"))
        .agg(F.sum("count").alias("events"))
    )
    file_date_total = F.sum("events").over(Window.partitionBy("file_date"))
    return delays.withColumn("share", F.col("events") / file_date_total)
