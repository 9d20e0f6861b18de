"""Tests that models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.learning import (
    factorization,
    forecasts,
    queries,
    recommendations,
    release_years,
    segments,
)
from playmart.operators import neighbours
from playmart.schemas import SONGPLAYS, SONGS, STAGING_EVENTS
from playmart.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    measure_shuffle_bytes,
    frame,
    collect_sorted_rows,
    run_sql,
)

PLAY_CUTOFF = datetime(2024, 11, 18)
LAPSE_CUTOFF_MS = 1_736_726_400_000
UPGRADE_CUTOFF_MS = 1_736_121_600_000
DAY_MS = 86_400_000


def compute_roc_auc(predictions):
    pdf = predictions.toPandas()
    ranks = pdf.iloc[:, 1].rank()
    labels = pdf.iloc[:, 2]
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_songs_by_user(source, condition):
    songs_sql = f"SELECT user_id, list(song_id) FROM songplays WHERE user_id <> '' AND {condition}"
    rows = run_sql(f"{songs_sql} GROUP BY ALL", source)[1]
    return defaultdict(set, {user: set(songs) for user, songs in rows})


def assert_valid_recommendations(rows, source):
    """Validate recommendations and return the holdout hit count of a top-10 popularity baseline."""
    train_songs = get_songs_by_user(source, f"start_time < '{PLAY_CUTOFF}'")
    holdout_songs = get_songs_by_user(source, f"start_time >= '{PLAY_CUTOFF}'")
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    recs_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train_songs.keys()
    baseline_hits = 0
    for user, played in train_songs.items():
        candidates, recs = [
            song for song in popular_songs if song not in played
        ], recs_by_user[user]
        assert [row.rank for row in recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.song_id for row in recs}.intersection(candidates)) == len(recs)
        assert all(
            np.inf > a.score >= b.score > -np.inf for a, b in zip(recs, recs[1:])
        )
        assert all(
            row.played_later == (row.song_id in holdout_songs[user]) for row in recs
        )
        baseline_hits += len(holdout_songs[user].intersection(candidates[:10]))
    return baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    rows = queries.recommend_songs(spark, large_sample).collect()
    baseline_hits = assert_valid_recommendations(rows, large_sample)
    assert sum(row.played_later for row in rows) > 1.5 * baseline_hits


def test_recommendations_on_edge_case_data_ignore_plays_after_cutoff(spark, odd):
    result = queries.recommend_songs(spark, odd)
    assert_valid_recommendations(result.collect(), odd)
    train_plays = (
        Tables(spark, odd).plays.where(F.year("start_time") < 2024).repartition(3)
    )
    assert_rows_equal(
        recommendations.recommend_songs(train_plays),
        collect_sorted_rows(result.drop("played_later")),
    )


def test_similar_songs_predict_cooccurrence_in_holdout_sessions(spark, large_sample):
    train_plays = Tables(spark, large_sample).plays.where(
        F.to_date("start_time") < PLAY_CUTOFF.date()
    )
    similar = defaultdict(set)
    for row in recommendations.similar_songs(
        recommendations.song_vectors(train_plays)
    ).collect():
        similar[row.song_id].add(row.similar_song_id)
    assert all(len(songs - {song}) == 10 for song, songs in similar.items())

    cooccurrence_sql = f"""
        SELECT DISTINCT a.song_id, b.song_id
        FROM songplays a JOIN songplays b USING (user_id, session_id)
        WHERE least(a.start_time, b.start_time) >= '{PLAY_CUTOFF}' AND a.song_id <> b.song_id
    """
    holdout_pairs = [
        (a, b)
        for a, b in run_sql(cooccurrence_sql, large_sample)[1]
        if {a, b} <= similar.keys()
    ]
    random_hit_rate = 10 / len(similar)
    assert np.mean([b in similar[a] for a, b in holdout_pairs]) > 15 * random_hit_rate


def test_most_similar_songs_come_from_shared_sessions(spark):
    rng = random.Random(1)
    sessions = [
        ("1", n, [f"{'abc'[n % 3]}{song}" for song in rng.sample(range(8), 5)])
        for n in range(90)
    ]
    invalid_sessions = [("", 1, ["a0", "b0"] * 20), ("1", None, ["a1", "c1"] * 20)]
    plays = [
        dict(
            user_id=user,
            session_id=n,
            song_id=song,
            start_time=datetime(2025, 1, 1, 0, i),
        )
        for user, n, songs in [*sessions, *invalid_sessions, ("2", 1, ["alone"] * 3)]
        for i, song in enumerate(songs)
    ]
    vectors = recommendations.song_vectors(frame(spark, SONGPLAYS, plays * 2))
    rows = recommendations.similar_songs(vectors, k=7).collect()
    assert len(rows) == 24 * 7
    assert all(row.song_id[0] == row.similar_song_id[0] for row in rows)


def test_sharding_hot_ids_yields_one_vector_per_id_and_similar_scores(
    spark, monkeypatch
):
    def compute_scores():
        factors = factorization.factorize(interactions, rank=6)
        users, songs = (
            np.array([row.vector for row in sorted(df.collect())]) for df in factors
        )
        return users @ songs.T

    rng = random.Random(1)
    pairs = {
        (user, 1 + user % 3 * 20 + rng.randrange(20)) for user in [*range(150)] * 6
    }
    pairs |= {(user, 0) for user in range(150) if user % 3} | {
        (0, song) for song in range(41)
    }
    interactions = frame(
        spark, "query int, item int, weight double", [(*pair, 1.0) for pair in pairs]
    )
    unsharded = compute_scores()
    monkeypatch.setattr(factorization, "SHARD_ENTRIES", 30)
    sharded = compute_scores()
    assert sharded.shape == unsharded.shape
    assert (
        np.abs(sharded[:, 0] - unsharded[:, 0]).mean()
        < 0.15
        > np.abs(sharded[0] - unsharded[0]).mean()
    )


def test_search_with_small_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 12)
    rng = np.random.default_rng(1)
    query_vectors, item_vectors = (
        rng.normal(size=(n, 4)).astype(np.float32) for n in (20, 90)
    )
    exclusions = {(0, item) for item in range(88)} | {
        (1, item) for item in range(0, 90, 2)
    }
    actual = neighbours.find_top_k_items(
        frame(
            spark, "query int, vector array<float>", enumerate(query_vectors.tolist())
        ),
        frame(spark, "item int, vector array<float>", enumerate(item_vectors.tolist())),
        frame(spark, "query int, item int", exclusions),
        k=5,
    )
    expected = []
    for query, scores in enumerate(query_vectors @ item_vectors.T):
        candidates = [
            int(item) for item in np.argsort(-scores) if (query, item) not in exclusions
        ]
        expected += [(query, item, rank) for rank, item in enumerate(candidates[:5], 1)]
    assert_rows_equal(actual.select("query", "item", "rank"), expected)


def test_default_search_matches_brute_force_and_prunes_most_cells(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 12)) * rng.lognormal(0, 0.3, size=(40, 1))
    query_vectors, item_vectors = (
        (centroids[rng.integers(40, size=n)] + rng.normal(0, 0.3, (n, 12))).astype(
            np.float32
        )
        for n in (300, 12_000)
    )
    query_vectors[::2] = rng.normal(size=(150, 12))
    items_df = frame(
        spark, "item int, vector array<float>", enumerate(item_vectors.tolist())
    )
    actual = neighbours.find_top_k_items(
        frame(
            spark, "query int, vector array<float>", enumerate(query_vectors.tolist())
        ),
        items_df,
        frame(spark, "query int, item int", []),
        k=10,
    )
    scores = query_vectors.astype(float) @ item_vectors.T
    top_items = np.argsort(-scores)[:, :10]
    expected = [
        (query, int(item), rank + 1)
        for (query, rank), item in np.ndenumerate(top_items)
    ]
    assert_rows_equal(actual.select("query", "item", "rank"), expected)
    _, cells = neighbours.cluster_items(items_df, 110)
    assert len(cells.sizes) > 100
    assert (cells.bounds(query_vectors) >= np.sort(scores)[:, [-10]]).mean() < 0.25


def test_query_is_not_replicated_per_searched_cell(spark):
    vectors = np.random.default_rng(4).normal(size=(2_500, 24)).astype(np.float32)
    items_df = frame(
        spark, "item int, vector array<float>", enumerate(vectors.tolist())
    )
    queries_df = items_df.toDF("query", "vector")
    self_pairs = items_df.selectExpr("item AS query", "item")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: neighbours.find_top_k_items(
            queries_df, items_df, self_pairs, 5
        ).count(),
    )
    assert shuffle_bytes < 20 * vectors.nbytes


def test_idle_cores_do_not_inflate_factorization_block_count():
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=64))
    block_counts = [
        factorization._choose_block_count(mock_spark, size)
        for size in (10**3, 10**7, 10**8, 10**9)
    ]
    assert block_counts == [2, 5, 5, 40]


def test_similar_songs_are_exact_nearest_neighbours(spark, sample, monkeypatch):
    captured_vectors = []
    original_search = recommendations.similar_songs
    monkeypatch.setattr(
        recommendations,
        "similar_songs",
        lambda v: captured_vectors.append(v) or original_search(v),
    )
    rows = sorted(queries.learn_similar_songs(spark, sample).collect())
    songs, vectors = zip(*sorted(captured_vectors[0].collect()))
    similarities = np.array(vectors) @ np.array(vectors).T - 9 * np.eye(len(songs))
    assert [row[:2] for row in rows] == [
        (song, rank) for song in songs for rank in range(1, 11)
    ]
    top_similarities = -np.sort(-similarities)[:, :10]
    assert [row.similarity for row in rows] == pytest.approx(
        top_similarities.ravel(), abs=1e-6
    )


def test_search_probes_more_cells_when_top_items_are_excluded(spark):
    item_vectors = np.random.default_rng(2).normal(size=(100, 4)).tolist()
    actual = neighbours.find_top_k_items(
        frame(spark, "query int, vector array<float>", [(0, item_vectors[0])]),
        frame(spark, "item int, vector array<float>", enumerate(item_vectors)),
        frame(spark, "query int, item int", [(0, item) for item in range(97)]),
        k=5,
    )
    assert_rows_equal(actual.select("item"), [(97,), (98,), (99,)])


LAPSE_LABELS_SQL = f"""
    SELECT user_id, count(*) FILTER (ts >= {LAPSE_CUTOFF_MS}
                                     AND ts < {LAPSE_CUTOFF_MS + 14 * DAY_MS}) = 0
    FROM staging_events WHERE user_id <> '' GROUP BY user_id HAVING min(ts) < {LAPSE_CUTOFF_MS}
"""
UPGRADE_LABELS_SQL = f"""
    SELECT user_id, count(*) FILTER (page = 'Upgrade' AND ts >= {UPGRADE_CUTOFF_MS}
                                     AND ts < {UPGRADE_CUTOFF_MS + 21 * DAY_MS}) > 0
    FROM staging_events WHERE user_id <> '' GROUP BY user_id
    HAVING last(level ORDER BY ts, level)
           FILTER (ts < {UPGRADE_CUTOFF_MS} AND level IN ('free', 'paid')) = 'free'
"""


@pytest.mark.parametrize(
    ("query", "outcomes", "least_area"),
    [
        (queries.predict_lapsed_users, LAPSE_LABELS_SQL, 0.68),
        (queries.predict_upgrades, UPGRADE_LABELS_SQL, 0.63),
    ],
    ids=["lapse", "upgrade"],
)
def test_forecasts_score_eligible_users_and_meet_minimum_auc(
    spark, large_sample, odd, query, outcomes, least_area
):
    for source in (odd, large_sample):
        result = query(spark, source)
        user_col, probability_col, label_col = result.columns
        assert_rows_equal(
            result.select(user_col, label_col), run_sql(outcomes, source)[1]
        )
        assert all(
            0 <= value <= 1
            for (value,) in collect_sorted_rows(result.select(probability_col))
        )
    assert compute_roc_auc(result) >= least_area


def test_forecasts_ignore_events_at_or_after_cutoff(spark, sample):
    events = Tables(spark, sample).events
    with_future, without_future = (
        forecasts.backtest(df, forecasts.LAPSE, date(2025, 1, 13)).drop("outcome")
        for df in (events, events.where(F.col("ts") < LAPSE_CUTOFF_MS))
    )
    assert_rows_equal(without_future, collect_sorted_rows(with_future))


def test_forecast_trained_on_single_class_returns_smoothed_rate(spark):
    daily_events = [{"user_id": "1", "ts": day * DAY_MS} for day in range(60)]
    events = frame(spark, STAGING_EVENTS, daily_events)
    assert_rows_equal(
        forecasts.backtest(events, forecasts.LAPSE, date(1970, 2, 20)),
        [("1", 0.2, False)],
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, large_sample):
    pdf = queries.listener_segments(spark, large_sample).toPandas()
    shares = pdf[list(segments.DAY_PARTS)].to_numpy()
    labels = pdf["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.5 * total_sum_of_squares


def test_segmentation_handles_fewer_distinct_listeners_than_segments(spark):
    hours_by_user = {"a": [5, 6], "b": [0, 11], "c": [23], "": [12]}
    plays = [
        {"user_id": user, "start_time": datetime(2025, 3, 9, hour, 30)}
        for user, hours in hours_by_user.items()
        for hour in hours
    ]
    a, b, c = sorted(
        segments.segment_listeners(frame(spark, SONGPLAYS, plays)).collect()
    )
    assert (a[1:5], c[1:5]) == ((0.5, 0.5, 0, 0), (0, 0, 0, 1))
    assert a.segment == b.segment != c.segment


def test_release_year_estimates_outperform_median_baseline(spark, large_sample):
    pdf = queries.estimate_release_years(spark, large_sample).toPandas()
    train_years = pdf[~pdf.held_out].known_year.dropna()
    holdout = pdf[pdf.held_out]
    assert pdf.estimated_year.between(train_years.min(), train_years.max()).all()
    mae = (holdout.estimated_year - holdout.known_year).abs().mean()
    assert mae <= 0.4 * (holdout.known_year - train_years.median()).abs().mean()


def test_release_year_estimates_cover_all_songs_without_holdout_leakage(spark, odd):
    known_years_sql = """
        SELECT song_id, min(year) FILTER (year > 0) AS known,
               known IS NOT NULL AND song_id[-1] IN ('0', '1', '2')
        FROM dim_songs GROUP BY song_id
    """
    result = queries.estimate_release_years(spark, odd)
    songs_with_estimates = result.dropna(subset=["estimated_year"]).drop(
        "estimated_year"
    )
    assert_rows_equal(songs_with_estimates, run_sql(known_years_sql, odd)[1])

    is_holdout = F.col("song_id").rlike("[012]$")
    altered_songs = Tables(spark, odd).songs.withColumn(
        "year", F.when(is_holdout, 1234).otherwise(F.col("year"))
    )
    altered_result = release_years.estimate_release_years(altered_songs, is_holdout)
    estimate_cols = ["song_id", "estimated_year"]
    assert_rows_equal(
        altered_result.select(estimate_cols),
        collect_sorted_rows(result.select(estimate_cols)),
    )


def test_release_year_estimate_is_null_without_known_years(spark):
    songs = frame(spark, SONGS, [("SO3", "Alpha", "AR1", 0, 200.0)])
    assert_rows_equal(
        release_years.estimate_release_years(songs), [("SO3", None, False, None)]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.recommend_songs,
        queries.learn_similar_songs,
        queries.predict_lapsed_users,
        queries.predict_upgrades,
        queries.listener_segments,
        queries.estimate_release_years,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert_rows_equal(query(spark, empty), [])
