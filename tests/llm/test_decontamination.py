from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import decontamination, queries
from playmart.llm.decontamination import (
    SIZE_CLASSES,
    MatchConfig,
    find_benchmark_matches,
)
from tests.llm.support import (
    SCHEMAS,
    make_edge_case_rows,
    documents,
    edited,
    generate_unique_text,
    read_corpus_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows


def benchmark(spark, items):
    return frame(spark, SCHEMAS["benchmark"], items)


@pytest.mark.parametrize("longest", [size_class.window for size_class in SIZE_CLASSES])
def test_fingerprint_is_bitwise_majority_vote(spark, longest):
    votes = np.random.default_rng(longest).integers(-(1 << 63), 1 << 63, 60)
    windows = [
        (c.window, start)
        for c in SIZE_CLASSES
        if c.window <= longest
        for start in range(20)
    ]
    df = frame(spark, "window int, start int", windows).withColumns(
        {"size": F.col("window"), "words": F.lit(votes), "votes": F.lit(votes)}
    )
    for row in decontamination.with_fingerprint(df, longest).collect():
        bit_counts = (
            (votes[row.start : row.start + row.size, None] >> np.arange(64)) & 1
        ).sum(axis=0)
        assert [row.fingerprint >> bit & 1 for bit in range(64)] == list(
            2 * bit_counts > row.size
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_block_index_covers_hamming_radius(radius):
    rng = random.Random(radius)
    indexed_masks = set(MatchConfig(radius=radius).block_changes)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            flip_mask >> shift & 0xFFFF in indexed_masks for shift in (0, 16, 32, 48)
        )


@pytest.mark.parametrize("index_rows", [2_000_000, 30_000])
def test_finds_items_of_every_size_at_every_offset(spark, index_rows):
    def make_item(size: int) -> str:
        return " ".join("a" if i % 3 == 2 else f"item{size}x{i}" for i in range(size))

    sizes = [*range(1, 52), 300]
    texts = {
        100 * size
        + offset: f"{generate_unique_text(size, offset)} {make_item(size)} {generate_unique_text(offset, offset % 3)}"
        for size in sizes
        for offset in range(7)
    }
    items = benchmark(spark, [(size, make_item(size)) for size in sizes])
    matches = find_benchmark_matches(
        documents(spark, texts), items, MatchConfig(index_rows=index_rows)
    )
    assert_rows_equal(matches, [(doc_id, doc_id // 100, 1.0) for doc_id in texts])


def test_matches_reformatted_and_lightly_edited_items_but_not_fragments(spark):
    items = {
        item_id: generate_unique_text(item_id, 40 + item_id % 30)
        for item_id in range(60)
    }
    transforms = {
        "restyled": lambda text: ",\n".join(text.upper().split()) + "!",
        "replaced": lambda text: edited(text, [20]),
        "inserted": lambda text: " ".join(
            [*text.split()[:20], "extra", *text.split()[20:]]
        ),
        "half": lambda text: " ".join(text.split()[:25]),
        "shuffled": lambda text: " ".join(sorted(text.split())),
    }
    cases = [(kind, item_id) for kind in transforms for item_id in items]
    texts = [
        f"{generate_unique_text(-n - 100, n)} {transforms[k](items[n])} {generate_unique_text(999, 30)}"
        for k, n in cases
    ]
    docs = documents(spark, enumerate(texts))
    matches = find_benchmark_matches(docs, benchmark(spark, items.items())).collect()
    assert all(cases[row.doc_id][1] == row.item_id for row in matches)
    matches_by_kind = {
        kind: [row for row in matches if cases[row.doc_id][0] == kind]
        for kind in transforms
    }
    assert (
        len(matches_by_kind["restyled"]) == 60
        and not matches_by_kind["half"]
        and not matches_by_kind["shuffled"]
    )
    assert len(matches_by_kind["replaced"]) == len(matches_by_kind["inserted"]) == 60
    for row in matches_by_kind["replaced"]:
        assert row.similarity == pytest.approx(
            1 - 5 / (len(items[row.item_id].split()) - 4)
        )


def test_randomly_edited_items_match_brute_force_shingle_search(spark):
    def get_shingles(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, texts, expected = random.Random(1), {}, []
    items = {
        item_id: generate_unique_text(item_id, 25 + 3 * item_id)
        for item_id in range(60)
    }
    for doc_id in range(900):
        item = items[doc_id % 60]
        words = item.split()
        for _ in range(1 + len(words) // 28):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
        texts[doc_id] = " ".join(
            [
                generate_unique_text(999, doc_id % 7),
                *words,
                generate_unique_text(998, doc_id % 5),
            ]
        )
        if (
            len(get_shingles(item) & get_shingles(texts[doc_id]))
            / len(get_shingles(item))
            >= 0.8
        ):
            expected.append((doc_id, doc_id % 60))
    assert 300 < len(expected) < 800
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items.items())
    )
    assert_rows_equal(matches.select("doc_id", "item_id"), expected)


def test_finds_split_item_regardless_of_gap_length(spark):
    words = generate_unique_text(1, 40).split()
    cases = [(pos, gap) for pos in (6, 20, 30) for gap in (12, 500)]
    texts = [
        " ".join([*words[:pos], generate_unique_text(2, gap), *words[pos:]])
        for pos, gap in cases
    ]
    split_item_rows = [(99, " ".join(words[:20])), (99, " ".join(words[20:]))]
    docs = documents(spark, [*enumerate(texts), *split_item_rows])
    matches = find_benchmark_matches(docs, benchmark(spark, [(1, " ".join(words))]))
    assert_rows_equal(matches, [(doc_id, 1, 32 / 36) for doc_id in range(len(cases))])


def test_shared_benchmark_template_is_not_contamination(spark):
    template = generate_unique_text(0, 60)
    items = benchmark(
        spark, [(n, f"{template} {generate_unique_text(n, 8)}") for n in range(1, 30)]
    )
    docs = documents(
        spark,
        {
            1: f"{template} {generate_unique_text(99, 50)}",
            2: f"so {template} {generate_unique_text(7, 8)}",
        },
    )
    assert_rows_equal(find_benchmark_matches(docs, items), [(2, 7, 1.0)])


def test_sample_matches_substring_search(spark, sample):
    items = [row["text"].upper() for row in read_corpus_rows(sample, "benchmark")]
    texts = read_document_texts(sample)
    expected = [
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in texts.items()
    ]
    assert any(flag for _, flag in expected)
    flagged = queries.flag_contamination(spark, sample)
    assert_rows_equal(flagged.select("doc_id", "contaminated"), expected)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    suffix = " ".join(generate_unique_text(5, 150_000).split()[-30:])
    items = [
        (4, suffix),
        (3, suffix),
        (3, suffix),
        (None, generate_unique_text(7, 20)),
        (5, None),
        (6, " ?! "),
    ]
    items = with_conflicting_columns(benchmark(spark, items))
    rows = collect_sorted_rows(decontamination.contamination(docs, items))
    assert len(rows) == len({doc_id for doc_id, _ in make_edge_case_rows()} - {None})
    assert [row for row in rows if row[1]] == [
        (5, True, 2, 3, 1.0),
        (7, True, 1, None, 1.0),
    ]
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert clean_docs.count() == sum(
        doc_id not in (5, 7, None) for doc_id, _ in make_edge_case_rows()
    )
    assert find_benchmark_matches(docs, items.limit(0)).count() == 0
