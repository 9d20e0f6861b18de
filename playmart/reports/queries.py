"""Report entry points. Each reads its tables from ``source``, a database or export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.joins import union_with_labels
from playmart.reports import (
    audience,
    catalog,
    charts,
    estimates,
    feedback,
    inspection,
    sessions,
    subscribers,
    traffic,
)
from playmart.schemas import WAREHOUSE_TABLES
from playmart.session import run_concurrently
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse


def inspect_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and users in the fact table and staged events to verify a load."""
    tables = Tables(spark, source)
    return inspection.load_totals(tables.plays, tables.events)


def preview_tables(spark: SparkSession, source: str) -> DataFrame:
    """Show five rows of each of the seven tables."""
    tables = Tables(spark, source)
    previews = run_concurrently(
        spark,
        lambda table: (table.name, inspection.preview(tables.read(table))),
        WAREHOUSE_TABLES,
    )
    return union_with_labels("table_name", dict(previews))


def top_listeners(spark: SparkSession, source: str) -> DataFrame:
    """List the ten (user, level) pairs with the most plays."""
    return charts.top_listeners(Tables(spark, source).plays)


def top_songs(spark: SparkSession, source: str) -> DataFrame:
    """List the 100 most played songs with title, artist and listener count."""
    tables = Tables(spark, source)
    return charts.top_songs(tables.plays, tables.songs, tables.artists)


def weekly_artist_chart(spark: SparkSession, source: str) -> DataFrame:
    """Rank each week's 20 most played artists and compare with the previous week."""
    return charts.weekly_artist_chart(Tables(spark, source).plays)


def top_songs_by_location(spark: SparkSession, source: str) -> DataFrame:
    """List each location's three most played songs with their local and overall share of plays."""
    return charts.top_songs_by_location(Tables(spark, source).plays)


def artist_listening_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each artist's monthly share of listening time, as a basis for payouts."""
    tables = Tables(spark, source)
    return catalog.listening_shares(tables.plays, tables.songs)


def catalog_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the played and unplayed songs in each artist's catalog."""
    tables = Tables(spark, source)
    return catalog.catalog_coverage(tables.plays, tables.songs)


def plays_by_artist_origin(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate plays by artist location on a ten-degree latitude/longitude grid."""
    tables = Tables(spark, source)
    return catalog.plays_by_origin(tables.plays, tables.artists)


def plays_by_weekday_hour(spark: SparkSession, source: str) -> DataFrame:
    """Count plays and listeners for each hour of the week."""
    return traffic.plays_by_weekday_hour(Tables(spark, source).plays)


def plays_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up plays, listeners and songs by day, month, year and overall."""
    return traffic.calendar_rollup(Tables(spark, source).plays)


def peak_concurrent_plays(spark: SparkSession, source: str) -> DataFrame:
    """Find the peak number of concurrent plays per day, for capacity planning."""
    return traffic.peak_concurrency(Tables(spark, source).events)


def platform_error_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare traffic and failed requests across client platforms and pages."""
    return traffic.platform_error_rates(Tables(spark, source).events)


def audience_cube(spark: SparkSession, source: str) -> DataFrame:
    """Break down plays by gender, level and release decade, with all subtotals."""
    tables = Tables(spark, source)
    return audience.audience_cube(tables.plays, tables.users, tables.songs)


def user_listening_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each listener's plays, distinct songs and artists, activity and top artist."""
    return audience.listening_profiles(Tables(spark, source).plays)


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each day."""
    return audience.rolling_active_users(Tables(spark, source).events)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for listener cohorts, grouped by week of first play."""
    return audience.cohort_retention(Tables(spark, source).plays)


def upgrade_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the users at each step of the free-to-paid conversion funnel."""
    return audience.upgrade_funnel(Tables(spark, source).events)


def daily_subscriber_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily paid subscriber balance: opening count, gains, losses and closing count."""
    return subscribers.subscriber_balance(Tables(spark, source).events)


def song_feedback(spark: SparkSession, source: str) -> DataFrame:
    """Attribute likes and dislikes to the preceding play and compute each song's approval rate."""
    return feedback.song_feedback(Tables(spark, source).events)


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Write a table of sessions with their duration, play count and entry and exit pages."""
    summary = sessions.session_summary(Tables(spark, source).events)
    return Warehouse.scratch(spark).save("sessions", summary)


def song_skip_rates(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often each song is skipped before its halfway point."""
    return sessions.skip_rates(Tables(spark, source).events)


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Write daily HyperLogLog sketches and merge them to estimate active users per period."""
    sketches = estimates.daily_user_sketches(Tables(spark, source).events)
    saved_sketches = Warehouse.scratch(spark).save("daily_user_sketches", sketches)
    return estimates.estimate_active_users(saved_sketches)


def approx_artist_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate every artist's monthly listeners with bounded memory per artist."""
    return estimates.estimate_artist_reach(Tables(spark, source).plays)


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration for each week."""
    return estimates.estimate_session_quantiles(Tables(spark, source).events)


def approx_heavy_songs(spark: SparkSession, source: str) -> DataFrame:
    """Find the songs with a large share of all logged plays, without counting every song."""
    return estimates.find_heavy_hitter_songs(Tables(spark, source).events)
