from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from playmart.llm.rare_elements import group_by_rare_elements
from playmart.storage.scratch import materialize
from tests.support import frame, measure_max_broadcast_rows


def find_candidate_pairs(
    spark, sets: list[set[int]], threshold: float
) -> set[tuple[int, int]]:
    """Regroup one bucket and return same-group pairs where both have `leads` or either has `attracts`."""
    sets_df = frame(
        spark, "node long, elements array<long>", enumerate(map(sorted, sets))
    )
    bucket_df = sets_df.selectExpr(
        "node", "1 AS weight", "0L AS group", f"{len(sets)} AS size"
    )
    groups = defaultdict(list)
    for row in (
        group_by_rare_elements(sets_df, bucket_df, threshold).orderBy("node").collect()
    ):
        groups[row.group].append(row)
    return {
        (left.node, right.node)
        for members in groups.values()
        for left, right in combinations(members, 2)
        if (left.leads and right.leads) or left.attracts or right.attracts
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidates_include_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng, sets = random.Random(1), []
    for _ in range(400):
        start = 10 * rng.randrange(40)
        rare_elements = rng.sample(range(start, start + 12), rng.randrange(13))
        sets.append({*range(-rng.randrange(1, 16), 0), *rare_elements})
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if len(left & right) / len(left | right) >= threshold
    }
    assert similar_pairs and similar_pairs <= find_candidate_pairs(
        spark, sets, threshold
    )


def test_pages_sharing_only_a_template_pair_only_with_the_bare_template(spark):
    pages = [{*range(100), *range(1000 * n, 1000 * n + 14)} for n in range(1, 200)]
    assert find_candidate_pairs(spark, [*pages, pages[7] | {-1}], 0.8) == {(7, 199)}
    assert find_candidate_pairs(spark, [set(range(100)), *pages], 0.8) == {
        (0, n) for n in range(1, 200)
    }
    assert find_candidate_pairs(spark, [], 0.8) == set()


def test_bucket_elements_are_not_broadcast(spark):
    elements_expr = "sequence(id div 2 * 100, id div 2 * 100 + 99) AS elements"
    sets_df = materialize(spark.range(100).selectExpr("id AS node", elements_expr))
    bucket_df = sets_df.selectExpr("node", "1 AS weight", "0L AS group", "100 AS size")
    assert (
        measure_max_broadcast_rows(
            spark, lambda: group_by_rare_elements(sets_df, bucket_df, 0.95).count()
        )
        < 1_000
    )
