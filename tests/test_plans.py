"""Tests that the main jobs produce physical plans that scale to a large cluster."""

import re

import pytest

from playmart.discovery import transitions
from playmart.plans import dimensions, facts, maintenance, profiles
from playmart.reports import audience, charts, sessions, traffic
from playmart.schemas import STAGING_EVENTS
from playmart.sources.json_records import parse_records
from playmart.sources.tables import Tables
from tests.support import get_executed_plan, settings

JOBS = {
    "parsing": lambda t: parse_records(
        t.log_records, STAGING_EVENTS.schema, t.log_paths()
    ),
    "users": lambda t: dimensions.build_users(t.events),
    "time": lambda t: dimensions.build_time(t.events),
    "plays": lambda t: facts.build_songplays(t.events, t.songs, t.artists),
    "levels": lambda t: profiles.build_level_history(t.events),
    "flat": lambda t: maintenance.denormalize_plays(
        t.plays, t.users, t.songs, t.artists, t.time
    ),
    "chart": lambda t: charts.weekly_artist_chart(t.plays),
    "top songs": lambda t: charts.top_songs(t.plays, t.songs, t.artists),
    "funnel": lambda t: audience.upgrade_funnel(t.events),
    "peaks": lambda t: traffic.peak_concurrency(t.events),
}


@pytest.fixture
def tables(spark, sample):
    return Tables(spark, sample)


def get_final_plan(df):
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_avoid_python_udfs_cross_joins_and_single_partition_windows(
    spark, tables, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = JOBS[job](tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_top_listeners_prunes_columns_and_avoids_global_sort(tables):
    plan = get_final_plan(charts.top_listeners(tables.plays))
    assert "ReadSchema: struct<user_id:string,level:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_build_songplays_shuffles_events_once(tables):
    plan = get_final_plan(
        facts.build_songplays(tables.events, tables.songs, tables.artists)
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "IsNotNull(artist_name)" in plan


def test_session_summary_does_not_shuffle_on_long_string_columns(tables):
    plan = get_final_plan(sessions.session_summary(tables.events))
    assert not re.search("Exchange.*(user_agent|artist_name)", plan)


@pytest.mark.parametrize(
    "job",
    [
        lambda t: sessions.skip_rates(t.events),
        lambda t: profiles.build_level_history(t.events),
        lambda t: transitions.successions(t.plays, "song_id"),
        lambda t: traffic.calendar_rollup(t.plays),
    ],
    ids=["skips", "levels", "successions", "rollup"],
)
def test_multi_branch_jobs_scan_source_table_once(tables, job):
    plan = get_final_plan(job(tables))
    assert plan.count("FileScan") == 1
