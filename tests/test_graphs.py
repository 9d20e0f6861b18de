"""Test graph and similarity algorithms against brute-force results on small inputs."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.discovery import affinity, queries, sql
from playmart.operators import pairs
from playmart.operators.communities import communities
from playmart.operators.components import connected_components
from playmart.operators.pagerank import pagerank
from playmart.operators.set_similarity import find_similar_sets
from playmart.schemas import SONGPLAYS
from tests.support import (
    assert_rows_equal,
    measure_shuffle_bytes,
    frame,
    collect_sorted_rows,
    run_sql,
)


def solve_exact_pagerank(nodes, edges):
    """Compute the random walk's stationary distribution by solving a dense linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def test_song_pagerank_matches_exact_solution(spark, source):
    songs = [
        song for (song,) in run_sql("SELECT DISTINCT song_id FROM songplays", source)[1]
    ]
    expected = solve_exact_pagerank(songs, run_sql(sql.SONG_TRANSITIONS, source)[1])
    assert dict(
        collect_sorted_rows(queries.song_pagerank(spark, source))
    ) == pytest.approx(expected, rel=1e-6)


def test_pagerank_converges_on_chain_into_cycle_with_split_hub(spark, monkeypatch):
    monkeypatch.setattr("playmart.operators.pagerank.LINKS_PER_PART", 6)
    hub_edges = [(21, n, n + 1) for n in range(20)]
    edges = [
        *((n, n + 1, 1) for n in range(20)),
        (20, 19, 1),
        (0, 21, 3),
        (22, 22, 1),
        *hub_edges,
    ]
    nodes_df = frame(spark, "node int", zip(range(24)))
    scores_df = pagerank(
        nodes_df, frame(spark, "source int, target int, weight int", edges)
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_exact_pagerank(range(24), edges), rel=1e-6
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (2, 3), (3, 1), (7, 7), (9, 8)]
    assert_rows_equal(
        connected_components(frame(spark, "a int, b int", edges)),
        [*((node, 100) for node in range(101, 400)), (2, 1), (3, 1), (9, 8)],
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 7) for start in range(0, 42, 7)]
    clique_edges = [
        (a, b, 1) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    ring_edges = [(clique[-1], (clique[-1] + 1) % 42, 1) for clique in cliques]
    communities_df = communities(
        frame(spark, "a int, b int, weight int", clique_edges + ring_edges)
    )
    assert_rows_equal(
        communities_df, [(node, clique[0]) for clique in cliques for node in clique]
    )


def test_splitting_hub_edges_preserves_communities(spark, monkeypatch):
    star_edges = [(hub, 100 * hub + leaf, 1) for hub in (1, 2, 3) for leaf in range(20)]
    edges_df = frame(
        spark, "a int, b int, weight int", [*star_edges, (1, 2, 1), (2, 3, 1)]
    )
    monkeypatch.setattr("playmart.operators.communities.HUB_ARCS", 6)
    assert_rows_equal(
        communities(edges_df),
        {(node, edge[0]) for edge in star_edges for node in edge[:2]},
    )


def test_community_iterations_do_not_shuffle_node_names_per_edge(spark):
    endpoint_exprs = "id div 40 AS a", "id div 1600 * 40 + id % 40 AS b"
    cliques_df = spark.range(25 * 1600).selectExpr(*endpoint_exprs).filter("a < b")
    edges_df = cliques_df.selectExpr(
        "sha2(string(a), 512)", "sha2(string(b), 512)", "1"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: communities(edges_df).count())
        < 400 * edges_df.count()
    )


def test_communities_partition_played_artists_with_sufficient_modularity(spark, sample):
    rows = queries.artist_communities(spark, sample).collect()
    community_ids = {row.artist_id: row.community_id for row in rows}
    played_artists = run_sql("SELECT DISTINCT artist_id FROM songplays", sample)[1]
    assert sorted((row.artist_id,) for row in rows) == sorted(played_artists)
    assert all(
        row.community_size == Counter(community_ids.values())[row.community_id]
        for row in rows
    )

    edges = [row[:3] for row in run_sql(sql.ARTIST_PAIRS, sample)[1]]
    total_weight = sum(weight for *_, weight in edges)
    volume_shares = Counter()
    for a, b, weight in edges:
        volume_shares[community_ids[a]] += weight / 2 / total_weight
        volume_shares[community_ids[b]] += weight / 2 / total_weight
    coverage = (
        sum(weight for a, b, weight in edges if community_ids[a] == community_ids[b])
        / total_weight
    )
    assert coverage - sum(share**2 for share in volume_shares.values()) > 0.15


def test_co_occurring_artists_share_community_regardless_of_session_position(spark):
    def make_session_artists(session_id):
        filler_artists = [f"once {session_id}-{position}" for position in range(4)]
        return [
            f"opener {session_id % 12}",
            *filler_artists,
            f"closer {session_id % 12}",
        ]

    plays = [
        {
            "user_id": "1",
            "session_id": session_id,
            "artist_id": artist,
            "songplay_id": position,
        }
        for session_id in range(36)
        for position, artist in enumerate(make_session_artists(session_id))
    ]
    rows = affinity.detect_artist_communities(frame(spark, SONGPLAYS, plays)).collect()
    community_ids = {row.artist_id: row.community_id for row in rows}
    assert all(
        community_ids[f"opener {n}"] == community_ids[f"closer {n}"] == f"closer {n}"
        for n in range(12)
    )


def test_artist_communities_handles_edge_cases_and_empty_tables(spark, odd, empty):
    play_counts = run_sql(
        "SELECT artist_id, count(*) FROM songplays GROUP BY ALL", odd
    )[1]
    assert_rows_equal(
        queries.artist_communities(spark, odd).select("artist_id", "plays"), play_counts
    )
    assert_rows_equal(queries.artist_communities(spark, empty), [])


@pytest.mark.parametrize("min_groups", [1, 3])
def test_frequent_pairs_are_exact_with_large_groups(spark, monkeypatch, min_groups):
    monkeypatch.setattr(pairs, "BLOCK_MEMBERS", 6)
    rng = random.Random(3)
    groups = [
        rng.sample(range(40), size) for size in [40, 30, 30, 12, 7, 6, *[1, 2, 5] * 8]
    ]
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(sorted(group), 2)
    )
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    assert_rows_equal(
        pairs.find_frequent_pairs(
            frame(spark, "group int, member int", memberships), min_groups
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_groups],
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_groups(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "int(id % 2) AS group", "int(id div 2) AS member"
    )
    small_group_df = frame(spark, "group int, member int", [(2, 5), (2, 6)])
    assert_rows_equal(
        pairs.find_frequent_pairs(large_groups_df.union(small_group_df), 3), [(5, 6, 3)]
    )


def test_similar_listeners_matches_brute_force(spark, source):
    expected = run_sql(sql.ALL_SIMILAR_LISTENERS, source)[1]
    assert_rows_equal(queries.similar_listeners(spark, source), expected)


def test_similar_sets_avoids_pair_explosion_on_frequent_elements(spark):
    element_expr = "if(id % 11 < 5, id % 11, if(id div 11 = 1, id - 11, id))"
    elements_df = spark.range(11 * 20_000).selectExpr(
        "id div 11 AS `set`", f"{element_expr} AS element"
    )
    assert_rows_equal(find_similar_sets(elements_df, 0.5), [(0, 1, 11, 1.0)])


@pytest.mark.parametrize(
    "block_members", [1, 200], ids=["large buckets", "small buckets"]
)
def test_finds_identical_sets_and_sets_at_similarity_threshold(
    spark, monkeypatch, block_members
):
    monkeypatch.setattr(pairs, "BLOCK_MEMBERS", block_members)
    sets = defaultdict(set)
    for n in range(200):
        sets[f"a{n}"] = set(range(100 * n, 100 * n + 15))
        sets[f"b{n}"] = set(range(100 * n + 5, 100 * n + 20))
    sets["copy"], sets["small"], sets["below"] = (
        sets["a0"],
        set(range(9)),
        set(range(-6, 9)),
    )
    elements = [
        (name, element) for name, members in sets.items() for element in members
    ] * 2
    actual = collect_sorted_rows(
        find_similar_sets(frame(spark, "set string, element int", elements), 0.5, 10)
    )

    threshold_pairs = {(f"a{n}", f"b{n}", 10, 0.5) for n in range(200)}
    assert set(actual) == threshold_pairs | {
        ("a0", "copy", 15, 1.0),
        ("b0", "copy", 10, 0.5),
    }
