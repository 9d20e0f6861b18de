from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.linking import (
    linked_classes,
    find_linked_pairs,
    filter_multi_node_groups,
)
from tests.llm.support import brute_force_connected_components
from tests.support import frame, collect_sorted_rows


def link_close_values(spark, values: dict[int, int], tile_rows: int):
    """Link one group's values that differ by at most 1; return the clusters and compared row count."""
    rows_compared = spark.sparkContext.accumulator(0)

    def find_close_pairs(payloads, bounds):
        assert np.diff(bounds).max() <= 4 * tile_rows
        rows_compared.add(len(payloads))
        numbers = payloads.to_numpy()
        return find_linked_pairs(
            bounds, lambda a, b: np.abs(numbers[a] - numbers[b]) <= 1
        )

    members = frame(spark, "node long, payload long", values.items())
    members = filter_multi_node_groups(
        members.withColumn("group", F.lit(1).cast("long"))
    )
    return (
        dict(collect_sorted_rows(linked_classes(members, find_close_pairs, tile_rows))),
        rows_compared.value,
    )


def test_large_sparse_group_matches_brute_force(spark):
    rng = random.Random(1)
    values = {node: rng.randrange(600) for node in range(300)}
    expected = brute_force_connected_components(
        values, lambda a, b: abs(values[a] - values[b]) <= 1
    )
    clusters, _ = link_close_values(spark, values, tile_rows=16)
    assert clusters == {
        node: cluster_id for node, cluster_id in expected.items() if node != cluster_id
    }


@pytest.mark.parametrize("first", [0, 1], ids=["led by a copy", "led by a stranger"])
def test_large_group_of_near_duplicates_scales_linearly(spark, first):
    values = {0: 99} | {node: node % 2 for node in range(first, 5000)}
    clusters, rows_compared = link_close_values(spark, values, tile_rows=32)
    assert clusters == dict.fromkeys(range(first + 1, 5000), first)
    assert rows_compared < 1.1 * len(values) * (1 + first)


def test_skips_comparisons_between_unflagged_members(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def find_links(payloads, bounds):
        rows_compared.add(len(payloads))
        numbers = payloads.to_numpy()
        return find_linked_pairs(bounds, lambda a, b: numbers[a] + numbers[b] == 10)

    flagged_nodes = {500: (9, True, True), 600: (5, True, False), 700: (5, True, False)}
    rows = [
        (1, node, *flagged_nodes.get(node, (node % 2, False, False)))
        for node in range(2000)
    ]
    schema = "group long, node long, payload long, leads boolean, attracts boolean"
    clusters = dict(
        collect_sorted_rows(
            linked_classes(
                filter_multi_node_groups(frame(spark, schema, rows)), find_links, 32
            )
        )
    )
    assert clusters == dict.fromkeys([*range(3, 2000, 2), 500], 1) | {700: 600}
    assert rows_compared.value < 3 * len(rows)
