from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.batches import iter_slices, rebatch_by_key
from playmart.llm.words import WordBatch, lowercase_texts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\0\xa0", max_size=90), min_size=1, max_size=6
)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_whitespace_split_with_one_hash_per_distinct_word(texts):
    words = WordBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    expected = [(text or "").encode().split() for text in texts]
    assert [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == expected
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (size - i) for size in range(50) for i in range(size + 1)
    ]
    assert len(set(WordBatch.of(pa.array([" ".join(variants)])).hashes)) == len(
        variants
    )


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_counts_are_independent_of_other_texts_in_batch(texts, size):
    text_indices, hashes, counts = WordBatch.of(pa.array(texts, pa.string())).shingles(
        size
    )
    for text_index, text in enumerate(texts):
        words = (text or "").encode().split()
        expected_counts = Counter(
            tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
        )
        assert sorted(counts[text_indices == text_index]) == (
            sorted(expected_counts.values()) if words else []
        )
        expected_hashes = WordBatch.of(pa.array([text], pa.string())).shingles(size)[1]
        assert np.array_equal(hashes[text_indices == text_index], expected_hashes)


def test_replaces_invalid_utf8_bytes():
    # Synthetic text, deliberately corrupted for this test.
    invalid_utf8 = pa.array([b"Caf\xe9 OK"], pa.binary()).view(pa.string())
    assert lowercase_texts(invalid_utf8).to_pylist() == [
        "caf\N{REPLACEMENT CHARACTER} ok"
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 10, None, "b" * 500, "", "c" * 60, "d" * 60, "e"])
    assert [(span.start, span.stop) for span in iter_slices(texts, 100)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]
    assert [(span.start, span.stop) for span in iter_slices(texts, 10_000, 4)] == [
        (0, 4),
        (4, 7),
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatching_keeps_groups_intact_for_any_batch_size(keys, batch_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatch_by_key(table.to_batches(batch_rows), "key")
        for start, stop in zip(bounds, bounds[1:])
    ]
    assert groups == [[key] * count for key, count in sorted(Counter(keys).items())]
