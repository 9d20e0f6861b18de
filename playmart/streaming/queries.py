"""Run streaming jobs to completion over the staged events of ``source`` in a scratch warehouse.

``source`` is a database or a directory of exports, and is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import SONGPLAYS, STAGING_EVENTS, TIME
from playmart.sources.tables import Tables
from playmart.storage.warehouse import Warehouse
from playmart.streaming import activity, attribution, loads, profiles, visits


def _read_event_stream(spark: SparkSession, source: str) -> DataFrame:
    return Tables(spark, source).stream(STAGING_EVENTS)


def stream_songplays(spark: SparkSession, source: str) -> DataFrame:
    """Load the fact table from the event stream and return the appended plays."""
    tables = Tables(spark, source)
    warehouse = tables.working_copy(SONGPLAYS)
    initial_loads = warehouse.loads(SONGPLAYS)
    loads.extend_songplays(
        warehouse, _read_event_stream(spark, source), tables.read
    ).awaitTermination()
    return warehouse.read_loads(
        SONGPLAYS, *(warehouse.loads(SONGPLAYS) - initial_loads)
    )


def stream_time_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Load the time dimension from the event stream and return the appended rows."""
    warehouse = Tables(spark, source).working_copy(TIME)
    initial_loads = warehouse.loads(TIME)
    loads.extend_time(warehouse, _read_event_stream(spark, source)).awaitTermination()
    return warehouse.read_loads(TIME, *(warehouse.loads(TIME) - initial_loads))


def stream_current_users(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's latest profile from the event stream."""
    warehouse = Warehouse.scratch(spark)
    profiles.track_profiles(
        warehouse, _read_event_stream(spark, source)
    ).awaitTermination()
    return warehouse.read(profiles.USER_PROFILES).drop("bucket")


def stream_hourly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count deduplicated events and plays per hour and level from the event stream."""
    warehouse = Warehouse.scratch(spark)
    activity.count_hourly_activity(
        warehouse, _read_event_stream(spark, source)
    ).awaitTermination()
    return warehouse.read(activity.HOURLY_ACTIVITY)


def stream_trending_songs(spark: SparkSession, source: str) -> DataFrame:
    """Rank the five most played songs per 24-hour sliding window from the event stream."""
    warehouse = Warehouse.scratch(spark)
    activity.chart_trending_songs(
        warehouse, _read_event_stream(spark, source)
    ).awaitTermination()
    return warehouse.read(activity.TRENDING_SONGS)


def stream_listening_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's streamed events into visits, using a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    visits.track_visits(warehouse, _read_event_stream(spark, source)).awaitTermination()
    return warehouse.read(visits.VISITS).drop("day")


def stream_advert_upgrades(spark: SparkSession, source: str) -> DataFrame:
    """Pair each streamed upgrade with the adverts played shortly before it in the same session."""
    warehouse = Warehouse.scratch(spark)
    attribution.link_adverts_to_upgrades(
        warehouse, _read_event_stream(spark, source)
    ).awaitTermination()
    return warehouse.read(attribution.ADVERT_UPGRADES)
