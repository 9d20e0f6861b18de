"""Table file layouts optimized for joins, lookups or incremental loads of a few days."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import Table
from playmart.storage.warehouse import Warehouse


def write_bucketed(
    warehouse: Warehouse, table: Table, df: DataFrame, buckets: int
) -> DataFrame:
    """Overwrite the table with ``df``, bucketed by its key and sorted by its sort key.

    Later loads preserve the bucketing, and joins or aggregations on the key avoid shuffling it.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    return warehouse.replace(table, df, buckets=buckets)


def stored_bucket_id() -> Column:
    """Extract the bucket ID from the source file name of each row in a bucketed table."""
    return F.regexp_extract("_metadata.file_name", r"_([0-9]+)\.[^_]*$", 1).cast("int")


def write_sorted(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Write ``<table>_sorted``, with files range-partitioned by the sort key.

    A filter on the leading sort column then skips most files. The primary key is the final range
    column, so even a single hot key is split into evenly sized ranges. This is a separate copy
    because each file spans all days, while loads need the original table to be laid out by day.
    """
    sorted_table = replace(table, name=f"{table.name}_sorted")
    return warehouse.replace(
        sorted_table, df.repartitionByRange(*table.sort_key, table.key)
    )


def repartition_by_day(table: Table, df: DataFrame) -> DataFrame:
    """Repartition into evenly sized date ranges, splitting large days by the sort key."""
    return df.repartitionByRange(
        F.to_date(table.time_column), *table.sort_key, table.time_column
    )


def write_by_day(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df``, writing sorted files that each contain a single day."""
    return warehouse.replace(table, repartition_by_day(table, df), daily_files=True)
