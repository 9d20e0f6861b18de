from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import linking, minhash, queries
from tests.llm.support import (
    make_edge_case_rows,
    brute_force_connected_components,
    documents,
    edited,
    generate_unique_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import measure_max_broadcast_rows, collect_sorted_rows


def hash_numbered_shingles(text: str) -> frozenset:
    words = text.lower().encode().split()
    shingle_counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    )
    return frozenset(
        hash((shingle, i))
        for shingle, count in shingle_counts.items()
        for i in range(count)
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_expected_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: hash_numbered_shingles(text) for doc_id, text in texts.items()}
    return brute_force_connected_components(
        shingles, lambda a, b: jaccard(shingles[a], shingles[b]) >= 0.8
    )


def compute_signatures(texts: list[str], num_hashes: int) -> np.ndarray:
    doc_indices, strips = minhash.build_unit_strips(pa.array(texts), 5)
    bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return minhash.compute_dart_signatures(strips, bounds, num_hashes)


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_unique_text(1, 12), generate_unique_text(1, 9)),
        (
            generate_unique_text(1, 300),
            edited(generate_unique_text(1, 300), range(0, 300, 40)),
        ),
        (generate_unique_text(1, 60_000), generate_unique_text(1, 20_000)),
        (
            "la " * 100 + generate_unique_text(1, 20),
            "la " * 30 + generate_unique_text(1, 20),
        ),
        (generate_unique_text(1, 50), generate_unique_text(2, 50)),
    ],
    ids=["short", "edited", "long", "weighted", "unrelated"],
)
def test_signature_agreement_estimates_weighted_jaccard(one, other):
    exact = jaccard(hash_numbered_shingles(one), hash_numbered_shingles(other))
    left_signature, right_signature = compute_signatures([one, other], 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(exact, abs=0.03)
    assert minhash.weighted_jaccard(pa.array([one, other]), 5)[0, 1] == pytest.approx(
        exact
    )
    assert np.array_equal(compute_signatures([other], 4096)[0], right_signature)


def test_sample_clusters_match_brute_force(spark, sample):
    result = queries.group_near_duplicates(spark, sample)
    expected = compute_expected_clusters(read_document_texts(sample))
    assert set(collect_sorted_rows(result)) == {
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    }


@pytest.mark.parametrize("loose_tiles", [16, 0], ids=["by tiles", "by rare shingles"])
def test_clusters_large_groups_transitive_chains_and_pairs_at_threshold(
    spark, monkeypatch, loose_tiles
):
    monkeypatch.setattr(linking, "MOST_LOOSE_TILES", loose_tiles)
    rng = random.Random(3)
    base = generate_unique_text(1, 200)
    texts = [
        edited(base, rng.sample(range(200), rng.randrange(7)), f"m{n}")
        for n in range(500)
    ]
    texts += [" ".join(text.split()[: rng.randrange(165, 200)]) for text in texts[:40]]
    texts += [generate_unique_text(2, 100)] * 300
    texts += [
        edited(generate_unique_text(3, 200), range(5, 5 + 30 * steps, 10))
        for steps in range(7)
    ]
    texts += [
        generate_unique_text(4, 104),
        generate_unique_text(4, 84),
        generate_unique_text(5, 104),
        generate_unique_text(5, 83),
    ]
    texts += [
        f"{generate_unique_text(6, 100)} {generate_unique_text(100 + n, 25)}"
        for n in range(200)
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    clusters = dict(
        collect_sorted_rows(minhash.cluster_near_duplicates(documents(spark, texts)))
    )
    assert clusters == compute_expected_clusters(texts)


@pytest.fixture
def compared(spark, monkeypatch):
    """Count the rows compared across all tiles, for both signature and text comparisons."""
    rows_compared = spark.sparkContext.accumulator(0)

    def linked_classes_spy(members, find_links, **options):
        def find_links_spy(payloads, bounds):
            rows_compared.add(len(payloads))
            return find_links(payloads, bounds)

        return linking.linked_classes(members, find_links_spy, **options)

    monkeypatch.setattr(minhash, "linked_classes", linked_classes_spy)
    return rows_compared


def test_large_group_just_below_threshold_scales_linearly(spark, compared):
    template = generate_unique_text(0, 104)
    num_docs = 12_000
    texts = {
        n: " ".join([template, *(f"p{n}x{i}" for i in range(14))])
        for n in range(num_docs)
    }
    near_duplicates = {
        num_docs + n: f"{texts[n]} again" for n in range(0, num_docs, 50)
    }
    clusters = dict(
        collect_sorted_rows(
            minhash.cluster_near_duplicates(documents(spark, texts | near_duplicates))
        )
    )
    assert clusters == {doc_id: doc_id % num_docs for doc_id in texts | near_duplicates}
    assert compared.value < minhash.MinHashConfig().bands * num_docs


def test_large_group_spanning_threshold_scales_linearly(spark, compared):
    rng = random.Random(4)
    original = generate_unique_text(0, 150)
    num_docs = 12_000
    edits = {n: rng.sample(range(5, 145, 5), n % 6) for n in range(num_docs)}
    texts = {
        n: edited(original, positions, f"copy{n}x") for n, positions in edits.items()
    }
    clusters = dict(
        collect_sorted_rows(minhash.cluster_near_duplicates(documents(spark, texts)))
    )
    assert clusters == {
        n: 0 if len(positions) <= 3 else n for n, positions in edits.items()
    }
    assert compared.value < 4 * minhash.MinHashConfig().bands * num_docs


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), (20, generate_unique_text(5, 149_000))]
        )
    )
    clusters = collect_sorted_rows(minhash.cluster_near_duplicates(docs))
    ids = {doc_id for doc_id, _ in make_edge_case_rows()} - {None}
    assert sorted(clusters) == sorted(
        ({i: i for i in ids} | {2: 1, 3: 1, 20: 5}).items()
    )
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert sorted(row.doc_id for row in rows) == sorted(ids - {2, 3})
    assert [row.text for row in rows if row.doc_id == 8] == [
        max(generate_unique_text(8, 60), generate_unique_text(9, 60))
    ]
    assert {row.class_id for row in rows} == {"mine"}


def test_does_not_broadcast_full_lsh_band_table(spark):
    docs = documents(spark, {n: generate_unique_text(n, 20) for n in range(500)})
    assert (
        measure_max_broadcast_rows(
            spark, lambda: minhash.drop_near_duplicates(docs).count()
        )
        <= 500
    )
