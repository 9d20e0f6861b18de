from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from playmart.llm import simhash
from playmart.llm.words import WordBatch
from tests.llm.support import (
    make_edge_case_rows,
    brute_force_connected_components,
    documents,
    edited,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def distance(left: int, right: int) -> int:
    return ((int(left) ^ int(right)) & UINT64_MASK).bit_count()


def test_each_bit_is_the_weighted_majority_of_the_terms():
    text = f"{generate_unique_text(1, 40)} " + "again and " * 20
    _, hashes, counts = WordBatch.of(pa.array([text])).shingles(5)
    terms = [
        (int(term_hash), int(count).bit_length())
        for term_hash, count in zip(hashes, counts)
    ]
    votes = [
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in terms)
        for bit in range(64)
    ]
    expected = sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
    assert distance(simhash.fingerprints_of(pa.array([text]), 5)[0], expected) == 0


def test_hamming_distance_grows_with_edit_size_regardless_of_position():
    text = generate_unique_text(1, 20_000)
    half_replaced = " ".join([*text.split()[:10_000], generate_unique_text(2, 10_000)])
    versions = [
        text,
        text.upper(),
        edited(text, [19_990]),
        half_replaced,
        generate_unique_text(3, 20_000),
    ]
    original, *variants = simhash.fingerprints_of(pa.array(versions), 5)
    case_change, small_edit, large_edit, unrelated = (
        distance(original, variant) for variant in variants
    )
    assert case_change == 0 and small_edit <= 3 < 10 < large_edit < unrelated


@pytest.mark.parametrize("radius, blocks", [(0, 1), (2, 3), (3, 6), (3, 5)])
def test_at_least_one_table_mask_excludes_all_bit_flips_within_radius(radius, blocks):
    masks = simhash.table_masks(radius, blocks)
    for bits in combinations(range(0, 64, 3), radius):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(not mask & flipped_bits for mask in masks)


def test_classes_match_brute_force_with_skewed_clusters(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {}
    for doc_id in range(900):
        value = centres[doc_id % 30 if doc_id % 3 == 0 else 0]
        for bit in rng.sample(range(64), rng.randrange(6)):
            value ^= 1 << bit
        fingerprints[doc_id] = value - (value >> 63 << 64)
    expected = brute_force_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 3
    )
    df = frame(
        spark, "doc_id long, fingerprint long", [*fingerprints.items(), (1000, None)]
    )
    actual = dict(collect_sorted_rows(simhash.fingerprint_classes(df)))
    assert actual == {
        fingerprints[doc_id]: class_id for doc_id, class_id in expected.items()
    }


def test_fingerprints_every_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = simhash.with_fingerprints(docs)
    assert result.columns == docs.columns
    rows = result.select("text", "fingerprint").collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all((row.fingerprint == 0) == (not (row.text or "").strip()) for row in rows)
    assert len(set(rows)) == len({row.text for row in rows})
    assert dict(collect_sorted_rows(simhash.fingerprint_classes(result)))[0] == 1


def test_revisions_are_compared_with_their_original_and_its_successor(spark):
    text = generate_unique_text(1, 400)
    other_text = generate_unique_text(2, 400)
    rows = [
        (1, text, text, 2),
        (2, other_text, text, 3),
        (3, text, None, 9),
        (4, None, "", 4),
    ]
    docs = frame(spark, "doc_id long, text string, edited string, next_id long", rows)
    doc1, doc2, doc3, doc4 = simhash.compare_revisions(docs).orderBy("doc_id").collect()
    assert (doc1.near_edited, doc1.n_chars, doc3.class_id) == (1.0, len(text), 1)
    assert doc1.near_next == doc2.near_edited == doc2.near_next < 0.75
    assert (doc3.near_next, doc4.fingerprint, doc4.near_next) == (None, "0" * 16, 1.0)
    assert simhash.compare_revisions(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius, blocks", [(1, 2), (2, 3), (3, 4)])
def test_classes_match_brute_force_with_dense_clusters(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr("playmart.llm.linking.MOST_LOOSE_TILES", 0)
    rng, fingerprints = random.Random(radius), []
    flippable_bits = [-(1 << 63), *(1 << bit for bit in range(55 - 6 * radius, 63))]
    for centre in (0, -1, rng.getrandbits(63)):
        flips = (
            rng.sample(flippable_bits, rng.randrange(2, 5 + 2 * radius))
            for _ in range(700)
        )
        fingerprints += [centre ^ sum(bits) for bits in flips]
    expected = brute_force_connected_components(
        range(len(fingerprints)),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= radius,
    )
    assert 100 < len(set(expected.values())) < 1800
    df = frame(spark, "doc_id long, fingerprint long", enumerate(fingerprints))
    actual = dict(collect_sorted_rows(simhash.fingerprint_classes(df, radius, blocks)))
    assert actual == {
        fingerprints[doc_id]: class_id for doc_id, class_id in expected.items()
    }
