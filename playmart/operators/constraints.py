"""Expressions and checks for declared table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.enrichment import enrich
from playmart.operators.joins import find_new_rows
from playmart.schemas import Table


def conform_columns(table: Table, df: DataFrame) -> list[Column]:
    """Return expressions that select, order and cast columns of ``df`` to the table schema."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise ValueError(f"rows for {table.name} lack the columns {missing}")
    return [
        F.col(field.name).cast(field.dataType.simpleString()) for field in table.schema
    ]


def too_wide(column: str, max_bytes: int) -> Column:
    """Check whether a string column exceeds ``max_bytes`` in UTF-8."""
    return F.octet_length(column) > max_bytes


def first_violation(table: Table) -> Column:
    """The first rule of ``table`` that a row breaks, such as ``too_wide:level``; else null."""
    null_checks = [F.when(F.isnull(name), f"missing:{name}") for name in table.not_null]
    length_checks = [
        F.when(too_wide(name, n), f"too_wide:{name}")
        for name, n in table.widths.items()
    ]
    return F.coalesce(*null_checks, *length_checks, F.lit(None).cast("string"))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicated non-null ``key`` values with their ``row_count`` and any ``aggregates``."""
    key_counts = (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent.

    Only distinct keys are shuffled. The missing keys, usually few, are joined back to the rows.
    """
    return enrich(
        child_df, find_new_rows(child_df.select(key), parent_df), [key], "inner"
    )
