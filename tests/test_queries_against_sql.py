"""Verify that each exact query matches an independent reference SQL query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.discovery import queries as discovery
from playmart.discovery import sql as discovery_sql
from playmart.matching import queries as matching
from playmart.matching import sql as matching_sql
from playmart.plans import queries as plans
from playmart.plans import sql as plans_sql
from playmart.quality import queries as quality
from playmart.quality import sql as quality_sql
from playmart.reports import queries as reports
from playmart.reports import sql as reports_sql
from playmart.streaming import queries as streaming
from playmart.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, assert_new_plays

EXACT_MATCH_QUERIES = {
    plans.stage_logs_all_or_nothing: plans_sql.LOG_FILE_LOAD_RESULTS,
    plans.stage_nested_json_paths: plans_sql.SONG_RELEASES,
    plans.replay_repaired_records: plans_sql.REPLAYED_REPAIRS,
    plans.erase_cancelled_users: plans_sql.ERASURE_ROW_COUNTS,
    plans.merge_duplicate_songs: plans_sql.PLAYS_OF_MERGED_SONGS,
    plans.refresh_daily_song_totals: plans_sql.REFRESHED_SONG_TOTALS,
    plans.load_users: plans_sql.NEW_USERS,
    plans.load_songs: plans_sql.NEW_SONGS,
    plans.load_artists: plans_sql.NEW_ARTISTS,
    plans.load_time: plans_sql.NEW_TIME_ROWS,
    plans.insert_all_or_nothing: plans_sql.STRICT_INSERT_RESULTS,
    plans.upsert_users: plans_sql.MERGED_USERS,
    plans.user_level_history: plans_sql.LEVEL_HISTORY,
    plans.compact_songplays: plans_sql.DEDUPLICATED_PLAYS,
    plans.restore_missing_parents: plans_sql.RESTORED_PARENTS,
    plans.wide_songplays: plans_sql.DENORMALIZED_PLAYS,
    matching.reconcile_daily_matches: matching_sql.DAILY_MATCH_COUNTS,
    matching.unmatched_song_reasons: matching_sql.UNMATCHED_SONGS,
    matching.ambiguous_catalog_keys: matching_sql.AMBIGUOUS_SONG_KEYS,
    matching.tolerant_song_match: matching_sql.TOLERANT_MATCHES,
    matching.merge_artist_records: matching_sql.MERGED_ARTISTS,
    matching.artist_identity_groups: matching_sql.IDENTITY_GROUPS,
    quality.audit_primary_keys: quality_sql.DUPLICATE_PRIMARY_KEYS,
    quality.audit_play_uniqueness: quality_sql.SIMULTANEOUS_PLAYS,
    quality.audit_foreign_keys: quality_sql.MISSING_PARENTS,
    quality.check_required_values: quality_sql.REQUIRED_VALUE_COUNTS,
    quality.check_text_widths: quality_sql.TEXT_WIDTH_COUNTS,
    quality.profile_staging_columns: quality_sql.COLUMN_PROFILES,
    quality.session_item_gaps: quality_sql.ITEM_GAPS,
    quality.account_staged_events: quality_sql.EVENT_OUTCOMES,
    quality.audit_stale_dimensions: quality_sql.UNAPPLIED_CHANGES,
    quality.check_daily_volumes: quality_sql.DAILY_VOLUMES,
    quality.rejected_json_records: quality_sql.REJECTED_RECORDS,
    quality.json_key_drift: quality_sql.JSON_KEY_PROFILE,
    quality.late_log_records: quality_sql.ARRIVAL_DELAYS,
    reports.inspect_warehouse: reports_sql.LOAD_TOTALS,
    reports.top_listeners: reports_sql.TOP_LISTENERS,
    reports.top_songs: reports_sql.TOP_SONGS,
    reports.weekly_artist_chart: reports_sql.WEEKLY_ARTIST_CHART,
    reports.top_songs_by_location: reports_sql.TOP_SONGS_BY_LOCATION,
    reports.artist_listening_share: reports_sql.LISTENING_SHARES,
    reports.catalog_coverage: reports_sql.CATALOG_COVERAGE,
    reports.plays_by_artist_origin: reports_sql.PLAYS_BY_ORIGIN,
    reports.plays_by_weekday_hour: reports_sql.PLAYS_BY_WEEKDAY_HOUR,
    reports.plays_calendar_rollup: reports_sql.CALENDAR_ROLLUP,
    reports.peak_concurrent_plays: reports_sql.PEAK_CONCURRENCY,
    reports.platform_error_rates: reports_sql.PLATFORM_ERROR_RATES,
    reports.audience_cube: reports_sql.AUDIENCE_CUBE,
    reports.user_listening_profile: reports_sql.LISTENING_PROFILES,
    reports.rolling_active_users: reports_sql.ROLLING_ACTIVE_USERS,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.upgrade_funnel: reports_sql.UPGRADE_FUNNEL,
    reports.daily_subscriber_balance: reports_sql.SUBSCRIBER_BALANCE,
    reports.song_feedback: reports_sql.SONG_FEEDBACK,
    reports.session_summary: reports_sql.SESSION_SUMMARY,
    reports.song_skip_rates: reports_sql.SKIP_RATES,
    streaming.stream_time_dimension: plans_sql.NEW_TIME_ROWS,
    streaming.stream_current_users: streaming_sql.CURRENT_PROFILES,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_COUNTS,
    streaming.stream_trending_songs: streaming_sql.TRENDING_CHARTS,
    streaming.stream_listening_sessions: streaming_sql.USER_VISITS,
    streaming.stream_advert_upgrades: streaming_sql.ADVERTS_BEFORE_UPGRADES,
    discovery.next_song_transitions: discovery_sql.LIKELY_NEXT_SONGS,
    discovery.artists_heard_together: discovery_sql.ARTIST_PAIRS,
}

# Surrogate keys are arbitrary, so they are excluded from the comparison and only need to be new.
NEW_PLAY_QUERIES = {
    plans.load_songplays: plans_sql.MATCHED_PLAYS,
    plans.load_unseen_songplays: plans_sql.UNSEEN_PLAYS,
    plans.backfill_late_catalog_plays: plans_sql.RECOVERED_PLAYS,
    streaming.stream_songplays: plans_sql.UNSEEN_PLAYS,
}


def compare(spark, query, source):
    result_df = query(spark, source)
    if query in EXACT_MATCH_QUERIES:
        assert_matches_sql(result_df, EXACT_MATCH_QUERIES[query], source)
    else:
        assert_new_plays(result_df, NEW_PLAY_QUERIES[query], source, beside_stored=True)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, spark, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "query", [*EXACT_MATCH_QUERIES, *NEW_PLAY_QUERIES], ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
