"""Test appending to, replacing and reopening warehouse tables."""

import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.day_spans import DaySpans
from playmart.schemas import INT, TEXT, TIME, USERS, Table, rejects_of, schema_of
from playmart.storage.scratch import materialize, shared_folder
from playmart.storage.warehouse import LoadRefused, Warehouse
from tests.support import assert_rows_equal, frame

ANN = ("1", "Ann", "Oak", "F", "free")
BO = ("2", "Bo", None, "", "paid")
REGION_PARTITIONED_TABLE = Table(
    "by_region", schema_of(n=INT, region=TEXT), partitioned_by=("region",)
)


def users(spark, *rows):
    return frame(spark, USERS, rows)


def inject_write_failure(df):
    return df.repartition(2).withColumn(
        "level", F.raise_error("lost mid-write").cast("string")
    )


def reopen_warehouse(warehouse):
    """Open the same directory under a new database name to simulate a session with a fresh catalog."""
    return Warehouse(warehouse.spark, f"again_{uuid.uuid4().hex}", str(warehouse.root))


def test_appended_rows_can_be_queried_with_plain_sql(spark, warehouse):
    assert_rows_equal(warehouse.append(USERS, users(spark, ANN)), [ANN])
    assert_rows_equal(
        warehouse.append(USERS, users(spark, BO).select(USERS.columns[::-1])), [BO]
    )
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {warehouse.database}.dim_users"), [ANN, BO]
    )


def test_reopened_warehouse_registers_dimension_aliases(spark, warehouse):
    warehouse.append(USERS, users(spark, ANN))
    reopened_warehouse = reopen_warehouse(warehouse)
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {reopened_warehouse.database}.users"), [ANN]
    )
    reopened_warehouse.replace(USERS, users(spark, BO), buckets=2)
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {reopened_warehouse.database}.users"), [BO]
    )


def test_invalid_rows_are_written_to_rejects_with_violated_rule(spark, warehouse):
    null_id_row = (None, "Cy", None, None, "free")
    oversized_row = ("3", None, None, None, "éééé")
    warehouse.append(USERS, users(spark, ANN, null_id_row, oversized_row))
    assert_rows_equal(warehouse.read(USERS), [ANN])
    assert_rows_equal(
        warehouse.read(rejects_of(USERS)),
        [(*null_id_row, "missing:user_id"), (*oversized_row, "too_wide:level")],
    )


def test_strict_append_is_atomic(spark, warehouse):
    with pytest.raises(LoadRefused):
        warehouse.append(
            USERS, users(spark, ANN, {"level": "free"}), "first", strict=True
        )
    assert_rows_equal(warehouse.read(USERS), [])
    assert_rows_equal(
        warehouse.append(USERS, users(spark, ANN), "first", strict=True), [ANN]
    )


def test_append_is_idempotent_per_load_name_including_empty_loads(spark, warehouse):
    warehouse.append(USERS, users(spark, ANN), "first")
    warehouse.append(USERS, users(spark), "nothing")
    assert_rows_equal(warehouse.append(USERS, users(spark, BO), "first"), [ANN])
    assert_rows_equal(warehouse.append(USERS, users(spark, BO), "nothing"), [])
    assert_rows_equal(warehouse.read(USERS), [ANN])


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.append(USERS, users(spark, ANN))
    with pytest.raises(Exception, match="lost mid-write"):
        write(warehouse, USERS, inject_write_failure(users(spark, BO)), "second")
    assert not warehouse.has_load(USERS, "second")
    assert_rows_equal(warehouse.read(USERS), [ANN])
    assert_rows_equal(reopen_warehouse(warehouse).read(USERS), [ANN])


def test_replace_can_read_from_target_table_and_preserves_load_history(
    spark, warehouse
):
    warehouse.append(USERS, users(spark, ANN, ANN, BO), "first")
    assert_rows_equal(
        warehouse.replace(USERS, warehouse.read(USERS).distinct()), [ANN, BO]
    )
    warehouse.append(USERS, users(spark, ANN, ANN, BO), "first")
    assert_rows_equal(warehouse.read(USERS), [ANN, BO])


def test_replace_is_idempotent_per_load_name(spark, warehouse):
    warehouse.append(USERS, users(spark, ANN))
    for _ in range(2):
        warehouse.replace(
            USERS, warehouse.read(USERS).union(users(spark, BO)), "add-bo"
        )
    assert_rows_equal(warehouse.read(USERS), [ANN, BO])


def test_replace_deletes_only_old_versions_from_same_run(spark, warehouse):
    warehouse.replace(USERS, users(spark, ANN))
    reopened_warehouse = reopen_warehouse(warehouse)
    for _ in range(4):
        reopened_warehouse.replace(USERS, users(spark, BO))
    assert sorted((warehouse.root / "dim_users.data").names()) == ["1", "4", "5"]


def test_drop_deletes_data_without_restoring_previous_versions(spark, warehouse):
    warehouse.append(USERS, users(spark, ANN))
    files = warehouse.replace(USERS, users(spark, BO)).inputFiles()
    warehouse.drop(USERS)
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    assert_rows_equal(reopen_warehouse(warehouse).read(USERS), [])


def test_drop_empties_unregistered_table_without_deleting_files(spark, warehouse):
    files = warehouse.append(USERS, users(spark, ANN)).inputFiles()
    reopened_warehouse = reopen_warehouse(warehouse)
    assert reopened_warehouse.drop(USERS) == [
        str(warehouse.root / "dim_users.data" / "1")
    ]
    assert_rows_equal(reopened_warehouse.read(USERS), [])
    assert all(Path(file.removeprefix("file:")).exists() for file in files)


def test_partitions_are_overwritten_and_dropped_independently(spark, warehouse):
    rows = [(1, "a/b"), (2, "it's"), (3, "c")]
    warehouse.overwrite_partitions(
        REGION_PARTITIONED_TABLE, frame(spark, REGION_PARTITIONED_TABLE, rows)
    )
    warehouse.overwrite_partitions(
        REGION_PARTITIONED_TABLE, frame(spark, REGION_PARTITIONED_TABLE, [(4, "a/b")])
    )
    warehouse.drop_partitions(REGION_PARTITIONED_TABLE, ["it's", "absent"])
    assert_rows_equal(warehouse.read(REGION_PARTITIONED_TABLE), [(4, "a/b"), (3, "c")])
    assert_rows_equal(
        reopen_warehouse(warehouse).read(REGION_PARTITIONED_TABLE),
        [(4, "a/b"), (3, "c")],
    )


def test_read_days_pushes_down_date_predicate(spark, warehouse):
    time_rows = [{"start_time": datetime(2025, 1, day, 23, 59)} for day in (1, 2, 20)]
    warehouse.append(TIME, frame(spark, TIME, time_rows))
    day_spans = DaySpans.of(
        frame(spark, "day date", [(date(2025, 1, 2),)]), F.col("day")
    )
    result_df = warehouse.read_days(TIME, day_spans)
    assert_rows_equal(result_df.select("start_time"), [(datetime(2025, 1, 2, 23, 59),)])
    assert (
        "GreaterThanOrEqual(row_day"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"odd_{uuid.uuid4().hex}", str(tmp_path / "it's 100% here")
    )
    assert_rows_equal(warehouse.append(USERS, users(spark, ANN)), [ANN])
    assert_rows_equal(warehouse.read(USERS), [ANN])


def test_invalid_usage_raises_before_writing(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lack the columns"):
        warehouse.append(USERS, users(spark, ANN).drop("level"))
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(USERS, users(spark, ANN), "../elsewhere")
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a`; b")
    with pytest.raises(ValueError, match="already lies"):
        Warehouse(spark, warehouse.database, str(tmp_path))
    spark.sql(f"CREATE TABLE {warehouse.name_of(TIME)} (other int) USING parquet")
    with pytest.raises(ValueError, match="not created as a warehouse table"):
        warehouse.read(TIME)


def test_read_raises_on_decimal_scale_mismatch(spark, warehouse):
    warehouse.append(
        schemas.STAGING_SONGS, frame(spark, schemas.STAGING_SONGS, [{"year": 1}])
    )
    with pytest.raises(ValueError, match=r"decimal\(18,0\)"):
        reopen_warehouse(warehouse).read(schemas.staging_songs(decimals=5))
    warehouse.create(schemas.STAGING_EVENTS)
    with pytest.raises(ValueError, match=r"decimal\(18,0\)"):
        warehouse.read(schemas.staging_events(decimals=5))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(users(spark, ANN))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [ANN])


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077", "k8s://cluster"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
