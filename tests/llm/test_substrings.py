from __future__ import annotations

import random

import pytest

from playmart.llm import queries, sql
from playmart.llm.substrings import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    without_repeated_passages,
)
from tests.llm.support import (
    assert_equals_sql,
    make_edge_case_rows,
    documents,
    generate_unique_text,
    with_conflicting_columns,
)
from tests.support import settings


def brute_force_deduplicate_substrings(
    texts: dict[int, str], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    return deduplicated


def assert_equals_brute_force(spark, texts: dict[int, str], window: int) -> None:
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        rows = remove_repeated_passages(documents(spark, texts), window).collect()
    assert {
        row.doc_id: row.text.split() for row in rows
    } == brute_force_deduplicate_substrings(texts, window)
    for row in rows:
        total_span_length = sum(span.stop - span.start for span in row.removed_spans)
        assert row.n_words == len(texts[row.doc_id].split())
        assert row.n_removed == total_span_length == row.n_words - len(row.text.split())


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_sample_matches_reference_sql(spark, sample):
    result = queries.cut_repeated_passages(spark, sample)
    assert_equals_sql(result, sql.DEDUPLICATED_WORDS, sample)


def test_removes_50_word_but_not_49_word_duplicates_at_any_offset(spark):
    texts = {}
    for pair_id in range(2 * 31 * 31):
        passage = generate_unique_text(pair_id, 50 - pair_id % 2)
        for side, offset in enumerate(divmod(pair_id // 2, 31)):
            unique_prefix = " ".join(f"own{pair_id}-{side}-{i}" for i in range(offset))
            texts[2 * pair_id + side] = f"{unique_prefix} {passage}"
    assert_equals_brute_force(spark, texts, 50)


@pytest.mark.parametrize("window", [1, 5, 12, 50])
def test_matches_brute_force_on_spliced_texts(spark, window):
    rng = random.Random(window)
    sources = [
        generate_unique_text(1, 300).split(),
        ["la"] * 300,
        ["tick", "tock"] * 150,
    ]
    sources.append(rng.choices("ab", k=300))
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 150):
        starts = [rng.randrange(200) for _ in range(rng.randrange(4))]
        parts = [
            rng.choice(sources)[start : start + rng.randrange(2 * window + 2)]
            for start in starts
        ]
        texts[doc_id] = " ".join(word for part in parts for word in part)
    texts |= {600 + n: text for n, text in enumerate(list(texts.values())[:20])}
    assert_equals_brute_force(spark, texts, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = {
        1: "a b c",
        2: " x\ty\na  b\nc z\n",
        3: "x\n\na b c\n",
        4: "a b c",
        5: "a\xa0b c",
    }
    rows = (
        remove_repeated_passages(documents(spark, texts), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == ["a b c", " x\ty\nz\n", "x\n", "", "a\xa0b c"]
    assert [tuple(span) for span in rows[1].removed_spans] == [(2, 5)]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (20, generate_unique_text(5, 140_000) + " new"),
        (21, generate_unique_text(9, 60)),
        (22, generate_unique_text(10, 70)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *extra_rows])
    )
    rows = remove_repeated_passages(docs).collect()
    unchanged = [
        row for row in [*make_edge_case_rows(), extra_rows[2]] if row[0] is not None
    ]
    expected = sorted([*unchanged, (20, "new"), (21, "")], key=repr)
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == expected
    assert {row.doc_id: row.n_removed for row in rows if row.n_removed} == {
        20: 140_000,
        21: 60,
    }

    deduplicated_df = without_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert len(rows) == len(expected) - 1 and {row.n_words for row in rows} == {"mine"}
