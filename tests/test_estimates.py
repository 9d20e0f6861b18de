"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from playmart.reports import estimates, queries
from playmart.sources.sql import TIMED_EVENTS
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "odd", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(approx_df, exact_rows):
    """Assert that keys match and counts (last column) are within 5% or 2, whichever is larger."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_sorted_rows(approx_df), exact_rows)
    )
    assert actual.keys() == expected.keys()
    assert all(abs(actual[key] - n) <= max(0.05 * n, 2) for key, n in expected.items())


def test_approx_active_users_per_period_is_within_tolerance(spark, source):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT user_id) FROM ({TIMED_EVENTS})
            WHERE instant IS NOT NULL AND user_id IS NOT NULL GROUP BY 2"""
        for grain, start in {
            "all": "NULL",
            **{
                grain: f"date_trunc('{grain}', instant)"
                for grain in ("day", "week", "month")
            },
        }.items()
    )
    assert_close_counts(
        queries.approx_active_users(spark, source), run_sql(exact_sql, source)[1]
    )


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    events_df = spark.range(900_000).select(
        (F.col("id") % 400_000).cast("string").alias("user_id"),
        (F.col("id") * 288).alias("ts"),
    )
    sketches_df = estimates.daily_user_sketches(events_df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 40_000
    overall_df = estimates.estimate_active_users(sketches_df).filter("grain = 'all'")
    assert_close_counts(overall_df, [("all", None, 900_000, 400_000)])


def test_empty_user_id_is_counted(spark):
    events_df = spark.range(1).select(
        F.lit("").alias("user_id"), F.col("id").alias("ts")
    )
    active_users_df = estimates.estimate_active_users(
        estimates.daily_user_sketches(events_df)
    )
    assert_rows_equal(active_users_df.select("approx_users"), [(1,)] * 4)


def test_approx_monthly_artist_reach_is_within_tolerance(spark, source):
    exact_sql = """
        SELECT date_trunc('month', start_time)::DATE, artist_id, count(*), count(DISTINCT user_id)
        FROM songplays WHERE user_id <> '' GROUP BY ALL
    """
    assert_close_counts(
        queries.approx_artist_reach(spark, source), run_sql(exact_sql, source)[1]
    )


def test_session_quantiles_are_observed_durations_within_rank_error(spark, source):
    exact_sql = f"""
        SELECT week, list(duration ORDER BY duration)
        FROM (SELECT date_trunc('week', min(instant))::DATE AS week, max(ts) - min(ts) AS duration
              FROM ({TIMED_EVENTS})
              WHERE instant IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
              GROUP BY user_id, session_id)
        GROUP BY week
    """
    durations_by_week = dict(run_sql(exact_sql, source)[1])
    rows = collect_sorted_rows(queries.approx_session_quantiles(spark, source))
    assert sorted(row[:2] for row in rows) == [
        (w, p) for w in sorted(durations_by_week) for p in (50, 90, 99)
    ]
    for week, percentile, session_count, duration in rows:
        durations = durations_by_week[week]
        min_rank = bisect_left(durations, duration) + 1
        max_rank = bisect_right(durations, duration)
        tolerance = session_count / 200 + 1
        assert session_count == len(durations)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= session_count * percentile / 100
            <= max_rank + tolerance
        )


def test_finds_all_heavy_hitter_songs_with_exact_counts(spark, source):
    exact_sql = """
        SELECT artist_name, song, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
        FROM staging_events WHERE artist_name IS NOT NULL AND song IS NOT NULL
        GROUP BY artist_name, song QUALIFY n * 500 >= total
    """
    assert_rows_equal(
        queries.approx_heavy_songs(spark, source), run_sql(exact_sql, source)[1]
    )


def test_finds_heavy_hitter_at_threshold_among_single_play_songs(spark):
    song_col = F.when(F.col("id") % 500 == 0, "heavy").otherwise(
        F.col("id").cast("string")
    )
    events_df = spark.range(0, 100_000, 1, 7).withColumns(
        {"artist_name": F.lit("Ann"), "song": song_col}
    )
    assert_rows_equal(
        estimates.find_heavy_hitter_songs(events_df), [("Ann", "heavy", 200, 100_000)]
    )
