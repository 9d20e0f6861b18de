"""Test reports and data quality checks on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, HOUR_MS, utc_day
from playmart.quality.reconciliation import count_event_outcomes
from playmart.quality.staged import daily_volumes
from playmart.reports.feedback import song_feedback
from playmart.reports.subscribers import subscriber_balance
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS
from playmart.sources.tables import Tables
from tests.support import assert_rows_equal, frame


def make_events_df(spark, columns, rows):
    return frame(
        spark, STAGING_EVENTS, [dict(zip(columns.split(), row)) for row in rows]
    )


def test_event_counts_as_new_if_any_matched_song_adds_a_play(spark):
    base_event = ("Ann", "Alpha", Decimal(200), 0)
    rows = [(*base_event, user_id) for user_id in ("half", "half", "whole", None)] + [
        ("Ann", "Beta"),
        (),
    ]
    events_df = make_events_df(spark, "artist_name song length ts user_id", rows)
    songs = [(song_id, "Alpha", "A1", 0, 200.0) for song_id in ("S0" * 10, "S1", "S2")]
    existing_keys = [("half", "S1"), ("whole", "S1"), ("whole", "S2")]
    plays = [
        (1, datetime(1970, 1, 1), user_id, None, song_id, "A1")
        for user_id, song_id in existing_keys
    ]
    catalog_dfs = frame(spark, SONGS, songs), frame(spark, ARTISTS, [("A1", "Ann")])
    assert_rows_equal(
        count_event_outcomes(
            events_df, *catalog_dfs, frame(spark, SONGPLAYS, plays)
        ).drop("day"),
        [
            ("new_play", 2),
            ("stored_play", 1),
            ("set_aside", 1),
            ("unmatched", 1),
            ("no_song", 1),
        ],
    )


def test_volume_check_flags_only_missing_and_duplicated_days(spark, large_sample):
    def find_volume_anomalies(df):
        return (
            daily_volumes(df)
            .filter("verdict IN ('low', 'high')")
            .select("day", "verdict")
        )

    events_df = Tables(spark, large_sample).events
    missing_day = date(2024, 12, 18)
    duplicated_day = date(2025, 1, 8)
    assert_rows_equal(find_volume_anomalies(events_df), [])
    day = utc_day("ts")
    anomalous_df = events_df.filter(day != F.lit(missing_day)).union(
        events_df.filter(day == F.lit(duplicated_day))
    )
    assert_rows_equal(
        find_volume_anomalies(anomalous_df),
        [(missing_day, "low"), (duplicated_day, "high")],
    )
    assert_rows_equal(
        daily_volumes(anomalous_df).filter("year(day) = 1970").select("verdict"),
        [("stray",)],
    )


def test_subscriber_balance_uses_latest_state_per_user_and_day(spark):
    rows = [
        *[
            ("1", 0, "free", "Play"),
            ("1", 5, "paid", "Play"),
            ("2", 0, "free"),
            ("3", 0, "paid"),
        ],
        *[
            ("2", 2 * DAY_MS, "paid"),
            ("2", 2 * DAY_MS, "free"),
            ("", 3 * DAY_MS, "paid"),
        ],
        *[
            ("1", 9 * DAY_MS, "paid"),
            ("1", 9 * DAY_MS, None, "Cancel"),
            ("2", 9 * DAY_MS, "free"),
        ],
        *[("1", 10 * DAY_MS, "paid"), ("3", 11 * DAY_MS, "gold")],
    ]
    assert_rows_equal(
        subscriber_balance(make_events_df(spark, "user_id ts level page", rows)),
        [
            (date(1970, 1, 1), 0, 2, 0, 0, 0, 2),
            (date(1970, 1, 3), 2, 0, 1, 0, 0, 3),
            (date(1970, 1, 10), 3, 0, 0, 1, 1, 1),
            (date(1970, 1, 11), 1, 0, 1, 0, 0, 2),
        ],
    )


def test_vote_is_attributed_to_latest_strictly_earlier_play(spark):
    rows = [
        *[
            (0, "Like"),
            (1, "Play", 0, "Ann", "Alpha"),
            (2, "Like"),
            (2, "Like"),
            (2, "Like", 3),
        ],
        *[
            (5, "Dislike"),
            (5, "Play", None, "Zoe", "Zeta"),
            (5, "Play", 4, "Ann", "Beta"),
        ],
        *[
            (3 * HOUR_MS, "Dislike"),
            (9 * HOUR_MS, "Dislike"),
            (9 * HOUR_MS + 1, "Play", 9, "Ann"),
        ],
        (20 * HOUR_MS, "Like"),
    ]
    rows = [("1", 7, *row) for row in rows] + [("1", 8, 3, "Like"), ("", 7, 3, "Like")]
    events_df = make_events_df(
        spark, "user_id session_id ts page item_in_session artist_name song", rows
    )
    assert_rows_equal(
        song_feedback(events_df),
        [
            ("Ann", "Alpha", 1, 2, 1, 2 / 3),
            ("Ann", "Beta", 1, 0, 2, 0.0),
            ("Zoe", "Zeta", 1, 0, 0, None),
        ],
    )
