"""Test that hot-key joins avoid partition skew and return the same rows under every strategy."""

import pytest
from pyspark.sql import functions as F

from playmart.matching import queries as matching
from playmart.matching import sql as matching_sql
from playmart.operators import enrichment
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_next
from playmart.plans import queries as plans
from playmart.plans import sql as plans_sql
from playmart.quality import queries as quality
from playmart.quality import sql as quality_sql
from playmart.reports import queries as reports
from playmart.reports import sql as reports_sql
from playmart.storage.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    measure_rows_scanned,
    settings,
)

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Lower Spark's size thresholds so that small tables get the same plans as large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: half the rows have key 0, the rest one of 2,000 keys or null."""
    key_col = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 2_001
    )
    return materialize(
        spark.range(0, NUM_ROWS, 1, 8).select(key_col.alias("key"), "id")
    )


@pytest.fixture
def dimension(spark):
    """Build a dimension table aggregated by the join key, with every third key missing."""
    df = spark.range(4_000).select(
        (F.col("id") % 2_000).alias("key"), F.hex("id").alias("name")
    )
    return df.filter("key % 3 != 1").groupBy("key").agg(F.max("name").alias("name"))


def compute_max_partition_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(facts, dimension):
    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.max("name"))
        )

    assert "skew=true" not in get_aggregation_plan(facts.join(dimension, "key", "left"))
    assert "skew=true" in get_aggregation_plan(lookup_join(facts, dimension, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "broadcasts", "shuffles"),
    [(1_000_000, True, False), (5_000, True, True), (0, False, True)],
    ids=["all fits", "popular keys fit", "nothing fits"],
)
def test_enrich_respects_broadcast_size_limit(
    facts, dimension, monkeypatch, how, limit, broadcasts, shuffles
):
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(enrichment, "MAX_POPULAR_KEYS", 50)
    joined_df = enrichment.enrich(facts, dimension, ["key"], how)
    assert_rows_equal(joined_df, collect_sorted_rows(facts.join(dimension, "key", how)))
    plan = get_executed_plan(joined_df)
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        broadcasts,
        shuffles,
    )


def test_salting_reduces_skew_without_aqe(spark, facts, dimension, monkeypatch):
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        unsalted_df = facts.join(dimension, "key", "left")
        salted_df = enrichment.star_join(facts, {"key": dimension}, "id")
        assert_rows_equal(salted_df, collect_sorted_rows(unsalted_df))
        assert (
            compute_max_partition_share(salted_df)
            < 0.2
            < 0.5
            < compute_max_partition_share(unsalted_df)
        )


def test_with_next_distributes_hot_key_across_partitions(facts):
    period_col = F.floor(F.col("id") / 500)
    assert (
        compute_max_partition_share(
            with_next(facts, ["key"], ["id"], period_col, "id", ["next"])
        )
        < 0.2
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (plans.wide_songplays, plans_sql.DENORMALIZED_PLAYS),
        (plans.insert_all_or_nothing, plans_sql.STRICT_INSERT_RESULTS),
        (matching.reconcile_daily_matches, matching_sql.DAILY_MATCH_COUNTS),
        (quality.audit_primary_keys, quality_sql.DUPLICATE_PRIMARY_KEYS),
        (quality.audit_foreign_keys, quality_sql.MISSING_PARENTS),
        (reports.upgrade_funnel, reports_sql.UPGRADE_FUNNEL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_tables_exceed_broadcast_limit(
    spark, odd, monkeypatch, query, expected
):
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_BYTES", 250)
    monkeypatch.setattr(enrichment, "MAX_POPULAR_KEYS", 2)
    monkeypatch.setattr(enrichment, "POPULARITY_SAMPLE", 0.5)
    assert_matches_sql(query(spark, odd), expected, odd)


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (reports.upgrade_funnel, "staging_events", 1),
        (plans.wide_songplays, "songplays", 2),
    ],
    ids=["funnel", "flat table"],
)
def test_no_extra_scans_of_largest_table_when_broadcast_is_disabled(
    spark, sample, monkeypatch, query, table, scans
):
    monkeypatch.setattr(enrichment, "MAX_BROADCAST_BYTES", 0)
    rows_per_scan = measure_rows_scanned(
        spark, lambda: query(spark, sample).collect(), f"/{table}.parquet"
    )
    assert len(rows_per_scan) == scans
