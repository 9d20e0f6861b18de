"""Tests for table bucketing, sort order, daily partitioning and previews."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import groupby

from pyspark.sql import functions as F

from playmart.plans import dimensions, maintenance
from playmart.plans import queries as plans
from playmart.plans.sql import PLAYS_PER_EXTENDED_KEY
from playmart.quality import star
from playmart.quality.queries import audit_distribution_keys
from playmart.reports import queries as reports
from playmart.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources.tables import Tables
from playmart.storage import layout
from playmart.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    export_tables,
    frame,
    collect_sorted_rows,
    measure_rows_scanned,
    run_sql,
    settings,
)

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def collect_values_by_file(df, *columns):
    """Return the values of ``columns`` grouped by file, preserving each file's row order."""
    sorted_rows = sorted(
        df.select("_metadata.file_path", "_metadata.row_index", *columns).collect()
    )
    return [
        [row[2:] for row in rows]
        for _, rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_each_dimension_key_maps_to_one_bucket(spark, source):
    key_counts_sql = """
        SELECT 'dim_users', user_id, count(*) FROM dim_users GROUP BY ALL
        UNION ALL SELECT 'dim_songs', song_id, count(*) FROM dim_songs GROUP BY ALL
        UNION ALL SELECT 'dim_artists', artist_id, count(*) FROM dim_artists GROUP BY ALL
        UNION ALL SELECT 'dim_time', epoch_us(start_time)::VARCHAR, count(*)
                  FROM dim_time GROUP BY ALL
    """
    key_buckets = plans.write_clustered_dimensions(spark, source)
    assert_rows_equal(key_buckets.drop("bucket"), run_sql(key_counts_sql, source)[1])
    bucket_sizes = Counter(
        row.bucket for row in key_buckets.filter("table_name = 'dim_time'").collect()
    )
    assert set(bucket_sizes) <= set(range(16))
    assert (
        bucket_sizes.total() < 1_000
        or max(bucket_sizes.values()) <= 2 * bucket_sizes.total() / 16
    )


def test_bucketed_files_are_sorted_and_join_without_a_shuffle(spark, warehouse, sample):
    songs = Tables(spark, sample).songs.dropna(subset=["artist_id"])
    bucketed_df = layout.write_bucketed(warehouse, SONGS, songs, buckets=4)
    assert_rows_equal(bucketed_df, collect_sorted_rows(songs))
    files = collect_values_by_file(bucketed_df, "artist_id")
    assert len(files) == 4
    assert all(rows == sorted(rows) for rows in files)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in get_executed_plan(
            bucketed_df.join(bucketed_df.select("song_id"), "song_id")
        )


def test_clustered_star_counts_plays_for_existing_and_new_keys(spark, source):
    play_counts = plans.maintain_clustered_star(spark, source)
    assert_matches_sql(play_counts.drop("bucket"), PLAYS_PER_EXTENDED_KEY, source)


def test_incremental_loads_preserve_bucketing_for_joins(spark, sample):
    tables = Tables(spark, sample)
    initial_warehouse = tables.working_copy(SONGS, SONGPLAYS)
    layout.write_bucketed(initial_warehouse, SONGS, tables.songs, buckets=4)
    warehouse = Warehouse(
        spark, f"{initial_warehouse.database}_later", str(initial_warehouse.root)
    )
    assert dimensions.load_songs(warehouse, tables.staged_songs).count() > 100

    bucketed_df = warehouse.read(SONGS)
    assert all(
        rows == sorted(rows)
        for rows in collect_values_by_file(bucketed_df.dropna(), "artist_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        play_counts = maintenance.count_plays_per_key(warehouse, SONGS)
        plan = get_executed_plan(play_counts).split("== Initial Plan ==")[0]
    plan_above_scan, _ = plan.split("Bucketed: true")
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    stored_buckets = bucketed_df.select("song_id", layout.stored_bucket_id()).distinct()
    assert_rows_equal(
        play_counts.select("song_id", "bucket"), collect_sorted_rows(stored_buckets)
    )


def test_late_event_scans_only_its_day_of_compacted_fact_table(spark, sample):
    warehouse = Tables(spark, sample).working_copy(SONGPLAYS)
    compacted = maintenance.compact_songplays(warehouse)
    assert all(
        rows == sorted(rows)
        for rows in collect_values_by_file(compacted, *SONGPLAYS.sort_key)
    )
    day_row_count = compacted.filter("to_date(start_time) = '2024-10-27'").count()
    late_events = frame(spark, STAGING_EVENTS, [{"ts": 1_730_000_000_000}])

    def read_existing_plays():
        dimensions.read_stored_for_events(warehouse, SONGPLAYS, late_events).collect()

    assert (
        measure_rows_scanned(spark, read_existing_plays, "songplays.data")
        == [day_row_count]
        != [0]
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    users = spark.range(40_000, numPartitions=8).select(
        F.lit("77").alias("user_id"),
        *(F.md5(F.bin("id")).alias(c) for c in USERS.columns[1:]),
    )
    with settings(spark, SMALL_PARTITION_CONF):
        bucketed_df = layout.write_bucketed(warehouse, USERS, users, buckets=4)
    assert len(bucketed_df.inputFiles()) > 1
    assert bucketed_df.select(layout.stored_bucket_id()).distinct().count() == 1


def test_sorted_fact_table_contains_all_plays_in_sort_key_order(spark, source):
    result = plans.write_sorted_songplays(spark, source)
    plays_sql = "SELECT songplay_id, user_id, song_id, artist_id FROM songplays"
    assert_rows_equal(
        result.drop("file_name", "file_row"), run_sql(plays_sql, source)[1]
    )
    sorted_rows = sorted(
        result.collect(), key=lambda row: (row.file_name, row.file_row)
    )
    for _, rows in groupby(sorted_rows, key=lambda row: row.file_name):
        keys, positions = zip(*((row[1:4], row.file_row) for row in rows))
        assert list(keys) == sorted(keys)
        assert positions == tuple(range(len(positions)))


def test_sorted_write_range_partitions_files_and_splits_hot_key(
    spark, warehouse, sample
):
    is_hot_key = F.col("songplay_id") % 3 != 0
    plays = Tables(spark, sample).plays.withColumns(
        {
            name: F.when(is_hot_key, "77").otherwise(F.col(name))
            for name in SONGPLAYS.sort_key
        }
    )
    with settings(spark, SMALL_PARTITION_CONF):
        files = sorted(
            collect_values_by_file(
                layout.write_sorted(warehouse, SONGPLAYS, plays), "user_id"
            )
        )
    assert all(
        prev_file[-1] <= next_file[0] for prev_file, next_file in zip(files, files[1:])
    )
    assert max(map(len, files)) < plays.count() / 3


def test_preview_returns_subset_of_table_rows(spark, sample, empty):
    preview = reports.preview_tables(spark, sample).collect()
    for table in WAREHOUSE_TABLES:
        entries = [entry for entry in preview if entry.table_name == table.name]
        assert sorted(entry.row_no for entry in entries) == [1, 2, 3, 4, 5]
        rows = [json.loads(entry.row_json) for entry in entries]
        for row in rows:
            if "start_time" in row:
                row["start_time"] = datetime.fromisoformat(row["start_time"])
        preview_counts = Counter(
            tuple(row[name] for name in table.columns) for row in rows
        )
        assert preview_counts <= Counter(run_sql(f"FROM {table.name}", sample)[1])
    assert_rows_equal(reports.preview_tables(spark, empty), [])


def test_preview_of_small_table_returns_all_edge_case_rows(spark, tmp_path):
    users = [("", None, 'a "b"\n', "é", "free")] * 2
    source = export_tables(
        tmp_path, {USERS: users, TIME: [{"start_time": datetime.min}]}
    )
    preview = sorted(reports.preview_tables(spark, source).collect())
    assert [(row.row_no, *json.loads(row.row_json).values()) for row in preview] == [
        (1, "0001-01-01T00:00:00.000000", *[None] * 6),
        (1, *users[0]),
        (2, *users[1]),
    ]


def test_predicted_max_bucket_size_matches_bucketed_write(spark, warehouse, odd):
    user_keyed_table = replace(SONGPLAYS, key="user_id")
    bucketed_df = layout.write_bucketed(
        warehouse, user_keyed_table, Tables(spark, odd).plays, buckets=64
    )
    sizes = [
        size
        for _, size in bucketed_df.groupBy(layout.stored_bucket_id()).count().collect()
    ]
    assert_rows_equal(
        audit_distribution_keys(spark, odd).filter("column_name = 'user_id'"),
        [("user_id", len(sizes), max(sizes), max(sizes) * 64 / sum(sizes))],
    )


def test_bucket_skew_distinguishes_hot_key_from_uniform_key(spark):
    df = spark.range(8_000).selectExpr("id", "'same' AS constant")
    skew_stats = star.measure_bucket_skew(df, ["id", "constant"], buckets=8)
    assert_rows_equal(
        skew_stats.filter("column_name = 'constant'"), [("constant", 1, 8_000, 8.0)]
    )
    assert 1 <= skew_stats.filter("column_name = 'id'").first().skew < 1.1
