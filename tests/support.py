"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.schemas import Table

RAW_TABLES = (
    schemas.LOG_LINES,
    schemas.LOG_PATHS,
    schemas.SONG_FILES,
    schemas.REPAIRED_RECORDS,
)
ALL_TABLES = (*schemas.WAREHOUSE_TABLES, *RAW_TABLES)


def get_sample_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_parquet(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    # Parquet statistics exclude NaN, so DuckDB would wrongly prune filters based on them.
    pq.write_table(_to_arrow_table(table.schema, rows), path, write_statistics=False)


def export_tables(
    folder: Path, rows_by_table: Mapping[Table, Iterable[Mapping | tuple]]
) -> str:
    """Export every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table, ())
        )
    return str(folder)


def run_sql(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of exports and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of a DataFrame in a canonical order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    expected_columns, expected_rows = run_sql(sql, source)
    assert df.columns == expected_columns, f"{df.columns} instead of {expected_columns}"
    try:
        assert_rows_equal(df, expected_rows)
    except AssertionError as error:
        raise AssertionError(f"in {source}: {error}") from None


def assert_new_plays(
    df: DataFrame, sql: str, source: str, *, beside_stored: bool
) -> None:
    """Assert that the plays match the SQL result and have unique, non-null IDs.

    If ``beside_stored`` is set, the IDs must also not collide with those of stored plays.
    """
    assert df.columns == schemas.SONGPLAYS.columns
    assert_matches_sql(df.drop("songplay_id"), sql, source)
    ids = collect_sorted_rows(df.select("songplay_id"))
    if beside_stored:
        ids += run_sql("SELECT songplay_id FROM songplays", source)[1]
    assert (None,) not in ids
    assert len(ids) == len(set(ids))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_scanned(
    spark: SparkSession, job: Callable[[], object], location: str
) -> list[int]:
    """Run ``job`` and return the row count of each Parquet scan under ``location``."""
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.range(1).collect()
    first_id = get_latest_execution_id() + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        job()
    row_counts = []
    for execution_id in range(first_id, get_latest_execution_id() + 1):
        values = store.executionMetrics(execution_id).mkString("\0").split("\0")
        values = dict(value.split(" -> ", 1) for value in values if value)
        for node in to_list(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and location in node.desc():
                metric = next(
                    m
                    for m in to_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                row_counts.append(
                    int(values.get(str(metric.accumulatorId()), "0").replace(",", ""))
                )
    return row_counts


def capture_physical_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the physical plan of each query, including operator arguments."""
    store = spark._jsparkSession.sharedState().statusStore()
    return [
        store.execution(n).get().physicalPlanDescription()
        for n in _capture_execution_ids(spark, job)
    ]


def measure_max_broadcast_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the row count of its largest broadcast."""
    store = spark._jsparkSession.sharedState().statusStore()
    max_rows = 0
    for execution_id in _capture_execution_ids(spark, job):
        graph = store.planGraph(execution_id).makeDotFile(
            store.executionMetrics(execution_id)
        )
        row_counts = re.findall(
            r"<b>BroadcastExchange</b>.*?number of output rows: ([\d,]+)", graph
        )
        max_rows = max(
            [max_rows, *(int(count.replace(",", "")) for count in row_counts)]
        )
    return max_rows


def _capture_execution_ids(spark: SparkSession, job: Callable[[], object]) -> range:
    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        return store.executionsList().last().executionId()

    first_id = run_marker_query() + 1
    job()
    return range(first_id, run_marker_query())


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes ``job`` writes, with auto-broadcast off to simulate large tables."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job()
    return get_total_shuffle_bytes() - bytes_before


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files verbatim to their relative paths under ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)
