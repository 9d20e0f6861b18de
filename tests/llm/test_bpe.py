from __future__ import annotations

import base64
import codecs
import hashlib
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.bpe import Tokenizer, decode_documents, encode_documents
from playmart.llm.pieces import PRETOKENIZE_PATTERN, WHITESPACE, pretokenize
from playmart.llm.transducer import Transducer, IncrementalUtf8Decoder
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

VOCABULARIES = ["byte_bpe_50k", "byte_bpe_multi_50k"]
EDGE_CASE_TEXT_STRATEGY = st.text(
    "'''stlrevmd  é1²-。🎵\x1c" + WHITESPACE[:9], max_size=25
)


@cache
def rank_lines(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken").read_bytes()


@cache
def ranks_of(name: str) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines(name).splitlines())
    }


@cache
def both_tokenizers(name: str = VOCABULARIES[0]) -> tuple[Tokenizer, tiktoken.Encoding]:
    ranks = ranks_of(name)
    reference = tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(rank_lines(name)), reference


@settings(max_examples=1000)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokenize_matches_regex(texts):
    pieces, bounds = pretokenize(pa.array(texts))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(bounds, bounds[1:])
    ]
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=100)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    tokenizer, reference = both_tokenizers(name)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids) == texts


@pytest.mark.parametrize("max_arcs", [50, 1_000_000])
def test_encodes_long_runs_with_bounded_lookahead_and_cache_eviction(max_arcs):
    rng = random.Random(1)
    pieces = [
        unit * size
        for unit in ("a", "-", "=", " ", "ab", "ÃÂ")
        for size in (3, 70, 1001)
    ]
    pieces += ["".join(rng.choices("ether", k=size)) for size in (9, 100, 5000)]
    transducer = Transducer(ranks_of(VOCABULARIES[0]), max_arcs)
    ids = transducer.encode(pa.array([piece.encode() for piece in pieces])).to_pylist()
    assert ids == [both_tokenizers()[1].encode_ordinary(piece) for piece in pieces]
    assert transducer.lookahead < 400


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_incremental_utf8_decoder_matches_stdlib(chunks):
    decoder = IncrementalUtf8Decoder()
    reference = codecs.getincrementaldecoder("utf-8")("replace")
    assert [decoder.feed(chunk) for chunk in chunks] == [
        reference.decode(chunk) for chunk in chunks
    ]
    assert decoder.finish() == reference.decode(b"", final=True)


def test_decoding_token_by_token_never_splits_a_character():
    tokenizer, _ = both_tokenizers()
    parts = list(
        tokenizer.stream(tokenizer.encode(pa.array(["🎵 大きい"])).flatten(), at_once=1)
    )
    assert "".join(parts) == "🎵 大きい" and "" in parts[:-1]
    for invalid_id in (-1, 50_256, None):
        with pytest.raises(IndexError):
            tokenizer.decode(pa.array([[invalid_id]], pa.list_(pa.int32())))


def test_sample_matches_tiktoken(spark, sample):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text in read_document_texts(sample).items()
        for ids in [both_tokenizers()[1].encode_ordinary(text)]
    ]
    assert_rows_equal(queries.tokenize_documents(spark, sample), expected)


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(), (30, "<|endoftext|>")]
    encoded = encode_documents(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        decode_documents(encoded), [(doc_id, text or "") for doc_id, text in rows]
    )
    empty_docs = frame(spark, "doc_id long, token_ids array<int>", [(1, None), (2, [])])
    assert_rows_equal(decode_documents(empty_docs), [(1, ""), (2, "")])
