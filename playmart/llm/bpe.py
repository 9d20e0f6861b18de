"""Byte-level BPE encoding and decoding of documents.

Both run in a single pass without a shuffle. The vocabulary is broadcast, and each Python worker
caches its lazily built transducer across tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from playmart.llm.batches import Batches, sizes_to_bounds, map_batches, iter_slices
from playmart.llm.pieces import pretokenize
from playmart.llm.transducer import Transducer, IncrementalUtf8Decoder, concat_lists
from playmart.storage.folders import escape_glob

MAX_RANK_FILE_BYTES = 64 << 20
ENCODE_BATCH_SIZE = 1 << 20


def default_rank_file() -> str:
    """Return the URI of the 50k vocabulary, located by the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "pass a rank file, or set TOKENIZER_DIR to the folder of vocabularies"
        )
    base_uri = (
        tokenizer_dir
        if ":/" in tokenizer_dir
        else f"file:{os.path.abspath(tokenizer_dir)}"
    )
    return f"{base_uri}/byte_bpe_50k.tiktoken"


class Tokenizer:
    """Per-worker encoder and decoder for a rank file (one base64 token and its rank per line)."""

    def __init__(self, rank_lines: bytes):
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._transducer = Transducer(ranks)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        ids = np.arange(len(self._tokens) + 1, dtype=np.int32)
        self._single_ids = pa.ListArray.from_arrays(ids, ids[:-1])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Each distinct pre-token is encoded once. Those in the vocabulary map directly to their id.
        """
        pretokens, bounds = pretokenize(texts)
        pretokens = pretokens.dictionary_encode()
        lookup_indices = (
            pc.index_in(pretokens.dictionary, self._tokens)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        oov_indices = np.flatnonzero(lookup_indices < 0)
        lookup_indices[oov_indices] = len(self._tokens) + np.arange(len(oov_indices))
        encoded = self._transducer.encode(pretokens.dictionary.take(oov_indices))
        lookup_table = pa.concat_arrays([self._single_ids, encoded])
        return concat_lists(
            lookup_table.take(lookup_indices[pretokens.indices.to_numpy()]), bounds
        )

    def stream(self, ids: pa.Array, at_once: int = 1 << 14) -> Iterator[str]:
        """Decode ``ids``, yielding one text chunk per ``at_once`` tokens and then a final flush."""
        decoder = IncrementalUtf8Decoder()
        for start in range(0, len(ids), at_once):
            tokens = self._tokens.take(ids.slice(start, at_once))
            if tokens.null_count:
                raise IndexError("a token id is null or not in the vocabulary")
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten()
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        return [
            "".join(self.stream(ids[start:stop]))
            for start, stop in zip(bounds, bounds[1:])
        ]


@lru_cache(maxsize=1)
def _get_worker_tokenizer(rank_lines: bytes) -> Tokenizer:
    return Tokenizer(rank_lines)


def encode_documents(
    docs: DataFrame, rank_file: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning each row's ``doc_id`` and ``token_ids``.

    Each pre-token matched by ``pieces.PRETOKENIZE_PATTERN`` is encoded independently. There are no
    special tokens. Null and empty texts produce no tokens, and invalid UTF-8 bytes are encoded as
    U+FFFD. Duplicate rows and rows with a null id are encoded like any other. With ``round_trip``,
    the token ids are also decoded in the same pass, into the ``decoded`` column.
    """
    rank_lines = _broadcast_ranks(docs.sparkSession, rank_file)

    def encode(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            tokenizer = _get_worker_tokenizer(rank_lines.value)
            for row_slice in iter_slices(batch["text"], ENCODE_BATCH_SIZE, len(batch)):
                ids = tokenizer.encode(batch["text"][row_slice])
                yield batch["doc_id"][row_slice], ids, *(
                    [tokenizer.decode(ids)] if round_trip else []
                )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode ``token_ids``, returning each row's ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string, and invalid UTF-8 decodes to U+FFFD. A null or
    out-of-vocabulary token id fails the job, since it means that the vocabulary is wrong.
    """
    rank_lines = _broadcast_ranks(encoded.sparkSession, rank_file)

    def decode(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield batch["doc_id"], _get_worker_tokenizer(rank_lines.value).decode(
                batch["token_ids"]
            )

    return map_batches(
        encoded.select("doc_id", "token_ids"), decode, "doc_id long, text string"
    )


def _broadcast_ranks(spark: SparkSession, rank_file: str | None) -> Broadcast:
    path = rank_file or default_rank_file()
    files = spark.read.format("binaryFile").load(escape_glob(path))
    rows = (
        files.filter(files["length"] <= MAX_RANK_FILE_BYTES).select("content").take(2)
    )
    if len(rows) != 1:
        raise ValueError(
            f"{path} is not one file of at most {MAX_RANK_FILE_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(bytes(rows[0].content))
