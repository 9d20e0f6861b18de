from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.bpe import decode_documents
from tests.llm.support import (
    SCHEMAS,
    make_edge_case_rows,
    edited,
    generate_unique_text,
    read_corpus_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows

QUERIES = [
    queries.archive_pages,
    queries.shard_documents,
    queries.score_toxicity,
    queries.extract_articles,
    queries.cut_repeated_passages,
    queries.score_quality,
    queries.tokenize_documents,
    queries.flag_contamination,
    queries.group_near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_unique_text(n, 120) for n in range(100, 300)}
    passage = generate_unique_text(1, 60)
    item = generate_unique_text(2, 30)
    # The insults are synthetic test data.
    texts = clean | {n: f"{clean[100 + n]} you stupid pathetic scum" for n in range(20)}
    texts |= {400: clean[150], 401: edited(clean[151], [60])}
    texts |= {n: f"{generate_unique_text(n, 80)}\n{passage}" for n in (402, 403)}
    texts |= {
        404: passage,
        405: f"{generate_unique_text(405, 50)} {item} {generate_unique_text(406, 50)}",
    }
    source = write_corpus(tmp_path, documents=texts.items(), benchmark=[(1, item)])

    expected = clean | {402: texts[402], 403: generate_unique_text(403, 80)}
    corpus_pipeline.main([source, str(tmp_path / "tokens")])
    result = spark.read.parquet(str(tmp_path / "tokens"))
    assert_rows_equal(decode_documents(result), expected.items())
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]
    assert_rows_equal(result.select("doc_id", "decoded_sha256"), digests)


@pytest.mark.parametrize(
    "name, rows", list(zip(dict(corpus_pipeline.STAGES), [15, 9, 13, 13, 15]))
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, rows):
    input_rows = [
        *make_edge_case_rows(),
        (
            20,
            f"{generate_unique_text(5, 55)} {generate_unique_text(20, 3)}",
            "en",
            "web",
            1,
        ),
    ]
    docs = with_conflicting_columns(frame(spark, SCHEMAS["documents"], input_rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path))
    output_rows = result.collect()
    assert len(output_rows) == rows
    assert name == "bpe" or result.dtypes == docs.dtypes
    if name == "substring_dedup":
        assert [row.n_chars for row in output_rows if row.doc_id == 20] == [
            len(generate_unique_text(20, 3))
        ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, kind",
    [(queries.score_toxicity, "toxic"), (queries.score_quality, "quality")],
)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, sample, tmp_path, query, kind
):
    num_folds, holdout_fold = queries.HOLDOUT_FOLDS[kind]
    labels = [
        (
            doc_id,
            *(
                value ^ (zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold)
                for value in values
            ),
        )
        for doc_id, *values in (
            row.values() for row in read_corpus_rows(sample, "labels")
        )
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in read_corpus_rows(sample, "documents")
    ]
    modified_source = write_corpus(tmp_path, documents=texts[::-1], labels=labels)
    before, after = (
        collect_sorted_rows(query(spark, source))
        for source in (sample, modified_source)
    )
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-6
    )
