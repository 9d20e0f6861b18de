"""Tests that the generic operators match simple reference implementations."""

import random
from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators import joins
from playmart.operators.day_spans import DaySpans, build_day_filter
from playmart.operators.fingerprints import deduplicate_by_fingerprint
from playmart.operators.keys import SurrogateKeyGenerator
from playmart.operators.ranking import get_latest_distinct_rows, global_top_k
from playmart.operators.sequences import (
    with_next,
    with_next_time,
    with_previous,
    with_running_total,
)
from playmart.quality.staged import find_item_gaps
from playmart.schemas import STAGING_EVENTS
from tests.support import assert_rows_equal, frame, collect_sorted_rows, settings

KEY_STRATEGY = st.sampled_from([None, "", "a", "b", "A"])
SMALL_INT_STRATEGY = st.none() | st.integers(0, 3)


@given(st.lists(KEY_STRATEGY, max_size=6), st.lists(KEY_STRATEGY, max_size=3))
@example(["a", "b", None], [])
@example(["a", "b", None], ["a"])
@example(["a", "b", None], ["a", None])
def test_filter_not_in_matches_sql_semantics(spark, keys, existing_keys):
    df, existing_df = (
        frame(spark, "k string", zip(values)) for values in (keys, existing_keys)
    )
    expected = spark.sql(
        "FROM {a} SELECT k WHERE k NOT IN (SELECT k FROM {b})", a=df, b=existing_df
    )
    assert_rows_equal(
        joins.filter_not_in(df, existing_df, "k"), collect_sorted_rows(expected)
    )


@given(
    st.lists(st.tuples(KEY_STRATEGY, SMALL_INT_STRATEGY), min_size=8),
    st.lists(st.tuples(KEY_STRATEGY, SMALL_INT_STRATEGY), min_size=8),
)
def test_find_new_rows_is_null_safe_set_difference(spark, rows, existing_rows):
    dfs = (frame(spark, "k string, n int", values) for values in (rows, existing_rows))
    assert_rows_equal(joins.find_new_rows(*dfs), set(rows) - set(existing_rows))


@given(
    st.lists(
        st.tuples(KEY_STRATEGY, SMALL_INT_STRATEGY, SMALL_INT_STRATEGY), min_size=15
    )
)
def test_latest_distinct_rows_match_join_on_max_timestamp(spark, values):
    df = frame(spark, "k string, t int, v int", values)
    expected = df.join(
        df.groupBy("k").agg(F.max("t").alias("t")), ["k", "t"]
    ).distinct()
    assert_rows_equal(
        get_latest_distinct_rows(df, "k", "t"), collect_sorted_rows(expected)
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    nan = float("nan")
    left_df = frame(
        spark, "k double, a int", [(0.0, 1), (nan, 2), (None, 3), (1.5, 4), (2.0, 5)]
    )
    right_df = frame(
        spark, "k double, b int", [(-0.0, 1), (nan, 2), (None, 3), (2.0, 4), (2.0, 5)]
    )
    assert_rows_equal(
        joins.lookup_join(left_df, right_df, "k", how),
        collect_sorted_rows(left_df.join(right_df, "k", how)),
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(
            frame(spark, "k int", [(1,)]), frame(spark, "k bigint", [(1,)]), "k"
        )


def test_prefilter_keeps_all_matches_and_is_skipped_for_large_batches(spark):
    existing_df = frame(spark, "k string", [("a",), ("a",), (None,), ("b",)])
    batch = frame(spark, "k string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        joins.prefilter_by_batch_keys(existing_df, batch, 3, ["k"]),
        [("a",), ("a",), (None,)],
    )
    assert (
        joins.prefilter_by_batch_keys(
            existing_df, batch, joins.MAX_BROADCAST_HASHES + 1, ["k"]
        )
        is existing_df
    )


def test_global_top_k_breaks_ties_and_ranks_from_one(spark):
    df = frame(spark, "k string, n int", [("c", 2), ("b", 2), ("a", 1), ("d", 5)])
    assert_rows_equal(
        global_top_k(df, "n", "k", 3), [("d", 5, 1), ("b", 2, 2), ("c", 2, 3)]
    )


@pytest.mark.parametrize(
    ("sliced", "plain"), [(with_next, F.lead), (with_previous, F.lag)]
)
@pytest.mark.parametrize("reach", [1, 3])
def test_lead_and_lag_across_periods_match_standard_window(spark, sliced, plain, reach):
    rng = random.Random(reach)
    group_sizes = {"dense": 250, "sparse": 30, "single": 1, None: 60}
    values = [
        (group, time, rng.choice([None, time]))
        for group, size in group_sizes.items()
        for time in rng.sample(range(-150, 150), size)
    ]
    df = frame(spark, "g string, t int, v int", values)
    output_cols = [f"step_{offset}" for offset in range(1, reach + 1)]
    window = Window.partitionBy("g").orderBy("t")
    expected = df.withColumns(
        {n: plain("v", i).over(window) for i, n in enumerate(output_cols, 1)}
    )
    assert_rows_equal(
        sliced(df, ["g"], ["t"], F.floor(F.col("t") / 10), "v", output_cols),
        collect_sorted_rows(expected),
    )


@given(st.lists(st.tuples(KEY_STRATEGY, st.integers(-12, 12)), min_size=60))
def test_with_next_time_skips_ties_and_crosses_periods(spark, values):
    df = frame(spark, "g string, t int", values)
    assert_rows_equal(
        with_next_time(df, ["g"], "t", F.floor(F.col("t") / 4), "next"),
        [
            (g, t, min((u for h, u in values if h == g and u > t), default=None))
            for g, t in values
        ],
    )


def test_fingerprints_distinguish_values_shifted_between_columns(spark):
    variants = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = frame(
        spark, "k int, x string, y string", [(1, *variant) for variant in variants] * 2
    )
    assert_rows_equal(deduplicate_by_fingerprint(df, ["k"]), [(1,)] * len(variants))


def test_running_totals_across_range_partitions_match_standard_window(spark):
    rng = random.Random(1)
    values = [(rng.choice("aaaaaabc"), n, rng.choice([0, 1, 1, 9])) for n in range(500)]
    df = frame(spark, "g string, id int, n int", values)
    order_by = [F.desc("n"), "id"]
    expected = df.select(
        "*",
        F.sum("n").over(Window.partitionBy("g").orderBy(*order_by)),
        F.sum("n").over(Window.partitionBy("g")),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows_equal(
            with_running_total(df, ["g"], order_by, F.col("n")),
            collect_sorted_rows(expected),
        )


@pytest.mark.parametrize("stored_ids", [[], [-5], [3, 2**40], [0, 2**53, 2**63 - 1]])
def test_surrogate_keys_stay_unique_across_loads(spark, stored_ids):
    generator = SurrogateKeyGenerator("key")
    ids = list(stored_ids)
    for _ in range(3):
        keyed_df = generator.number(
            spark.range(0, 50, 1, 7), frame(spark, "key bigint", zip(ids))
        )
        ids += [row.key for row in keyed_df.collect()]
    assert len(set(ids)) == len(stored_ids) + 150


def test_surrogate_keys_continue_from_max_key_outside_recent_rows(spark):
    existing_df = frame(spark, "key bigint", [(3,), (9,)])
    keyed_df = SurrogateKeyGenerator("key", existing_df.filter("key = 3")).number(
        spark.range(0, 1, 1, 1), existing_df
    )
    assert_rows_equal(keyed_df, [(10, 0)])


def test_surrogate_key_range_stays_small_with_many_partitions(spark):
    empty_df = frame(spark, "key bigint", [])
    keyed_df = SurrogateKeyGenerator("key").number(
        spark.range(0, 200, 1, 100), empty_df
    )
    assert keyed_df.agg(F.max("key")).first()[0] < 2**21


@given(st.sets(st.integers(-2_000, 2_000), max_size=60))
@example(set(range(0, 2_000, 50)))
def test_bounded_number_of_day_spans_covers_all_batch_dates(spark, offsets):
    days = [(date(1970, 1, 1) + timedelta(offset),) for offset in offsets]
    batch = frame(spark, "day date", [*days, (None,)])
    spans = DaySpans.of(batch, F.col("day"))
    assert len(spans.spans) <= 16
    assert spans.rows == len(days)
    assert_rows_equal(batch.filter(spans.contain("day")), days)
    calendar = spark.range(-2_100, 2_100).selectExpr(
        "date_from_unix_date(int(id)) AS day"
    )
    assert_rows_equal(calendar.filter(build_day_filter(batch)), days)


def test_outlier_date_does_not_widen_day_spans(spark):
    batch = frame(spark, "day date", [(date(1970, 1, 1),), (date(1970, 4, 11),)])
    assert DaySpans.of(batch, F.col("day")).spans == ((0, 0), (100, 100))


def test_item_gaps_are_detected_at_bitmap_word_boundaries(spark):
    gaps = [0, 1, 62, 63, 64, 65, 127, 128]
    sessions = {gap: set(range(200)) - {gap} for gap in gaps}
    sessions |= {1_000: set(range(128)), 1_001: {*range(64), 300}, 1_002: {64}}
    events = [
        {"session_id": session, "item_in_session": item}
        for session, items in sessions.items()
        for item in items
    ]
    assert_rows_equal(
        find_item_gaps(frame(spark, STAGING_EVENTS, events)),
        [
            *((gap, 199, 199, 1, gap, 0) for gap in gaps),
            (1_001, 65, 300, 236, 64, 0),
            (1_002, 1, 64, 64, 0, 0),
        ],
    )
