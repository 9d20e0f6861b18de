"""Tests that song matching finds every match, even when it avoids enumerating all pairs."""

import itertools
from decimal import Decimal

import pytest

from playmart.matching import diagnosis, exact, queries, sql, tolerant
from playmart.schemas import ARTISTS, SONGS, STAGING_EVENTS
from tests.support import assert_matches_sql, assert_rows_equal, frame


def generate_single_edits(title):
    """Return ``title`` variants that delete, replace or insert one code point at each position."""
    splits = [(title[:pos], title[pos:]) for pos in range(len(title) + 1)]
    edits = [(a + b[1:], f"{a}\U0001f3b5{b[1:]}", f"{a}ж{b}") for a, b in splits]
    return set(itertools.chain(*edits)) - {title}


def event(artist_name, song, length):
    return {"artist_name": artist_name, "song": song, "length": Decimal(length)}


def run_tolerant_matching(spark, events, songs, artists):
    tables = ((STAGING_EVENTS, events), (SONGS, songs), (ARTISTS, artists))
    return tolerant.find_fuzzy_matches(
        *(frame(spark, table, rows) for table, rows in tables)
    )


def test_fuzzy_match_allows_one_title_edit_at_any_position(spark):
    titles = ["abcdéfghijk"[:size] for size in range(12)]
    songs = [(f"SO-{title}", title, title, None, 100.0) for title in titles]
    artists = [{"artist_id": title, "name": f"by-{title}"} for title in titles]
    one_edit = [
        (f"by-{t}", variant, f"SO-{t}")
        for t in titles
        for variant in generate_single_edits(t)
    ]
    two_edits = [(f"by-{title}", f"x{title}y", None) for title in titles]
    events = [event(name, variant, 100) for name, variant, _ in one_edit + two_edits]
    matches = run_tolerant_matching(spark, events, songs, artists)
    assert_rows_equal(
        matches.select("artist_name", "song", "song_id", "title_edits"),
        [(*m, 1) for m in one_edit],
    )


def test_fuzzy_match_allows_two_second_difference_at_any_duration(spark):
    durations = range(-10, 30)
    songs = [(f"SO{d}", "Alpha", f"AR{d}", None, float(d)) for d in durations]
    artists = [{"artist_id": f"AR{d}", "name": f" CAFÉ {d}"} for d in durations]
    events = [
        event(f"café {d}", "alpha ", d + offset)
        for d in durations
        for offset in range(-3, 4)
    ]
    matches = run_tolerant_matching(spark, events, songs, artists)
    assert_rows_equal(
        matches.select("song_id", "title_edits", "seconds_off"),
        [
            (f"SO{d}", 0, float(abs(offset)))
            for d in durations
            for offset in range(-2, 3)
        ],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.reconcile_daily_matches, sql.DAILY_MATCH_COUNTS),
        (queries.unmatched_song_reasons, sql.UNMATCHED_SONGS),
        (queries.ambiguous_catalog_keys, sql.AMBIGUOUS_SONG_KEYS),
        (queries.tolerant_song_match, sql.TOLERANT_MATCHES),
    ],
    ids=["exact", "unmatched", "ambiguous", "tolerant"],
)
def test_results_for_artists_with_many_names_match_reference_sql(
    spark, odd, monkeypatch, query, expected
):
    for module in (exact, diagnosis):
        monkeypatch.setattr(module, "FEW_NAMES", 2)
    assert_matches_sql(query(spark, odd), expected, odd)


def test_song_catalog_avoids_join_fanout_for_catch_all_artist(spark):
    songs = frame(
        spark, SONGS, [(f"SO{n}", f"title {n}", "AR", None, 9.0) for n in range(500)]
    )
    artists = frame(
        spark, ARTISTS, [{"artist_id": "AR", "name": f"name {n}"} for n in range(500)]
    )
    events = frame(
        spark, STAGING_EVENTS, [event("name 1", "title 2", 9), event("x", "title 3", 9)]
    )
    catalog = exact.build_song_catalog(songs, artists, events)
    assert_rows_equal(catalog, [("name 1", "title 2", 9.0, "SO2", "AR")])


def test_ambiguity_check_avoids_join_fanout_when_catch_all_artist_duplicates_every_song(
    spark,
):
    song_artists = spark.range(60_000).selectExpr(
        "concat('SO', id) AS song_id",
        "if(id % 2 = 0, 'various', concat('AR', id)) AS artist_id",
        "concat('title ', id div 2) AS title",
        "concat('name ', greatest(id, 1)) AS name",
        "9D AS duration",
    )
    ambiguous = diagnosis.find_ambiguous_song_keys(
        frame(spark, STAGING_EVENTS, []), song_artists, song_artists
    )
    assert_rows_equal(ambiguous, [("name 1", "title 0", 9.0, 2, ["SO0", "SO1"], 0)])


def test_unmatched_check_avoids_join_fanout_for_common_title_of_catch_all_artist(spark):
    ids_df = spark.range(60_000)
    artists = ids_df.selectExpr("'VARIOUS' AS artist_id", "concat('name ', id) AS name")
    songs = ids_df.selectExpr(
        "'VARIOUS' AS artist_id", "'Intro' AS title", "double(id) AS duration"
    )
    events = ids_df.selectExpr(
        "concat('name ', id) AS artist_name",
        "if(id % 3 = 0, 'Outro', 'Intro') AS song",
        "CAST(if(id % 3 = 1, -1, id) AS decimal(18, 0)) AS length",
        "'1' AS user_id",
    )
    reason_counts = (
        diagnosis.find_unmatched_songs(events, songs, artists).groupBy("reason").count()
    )
    assert_rows_equal(
        reason_counts, [("unknown_title", 20_000), ("other_duration", 20_000)]
    )
