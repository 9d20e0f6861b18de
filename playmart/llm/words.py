"""Vectorized word tokenization and n-gram hashing for a slice of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playmart.llm.batches import SLICE_ROW_BITS, enumerate_groups, find_run_bounds

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]``, is padded
    with one trailing space, and spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> WordBatch:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        data = padded.buffers()[2][: offsets[-1]].to_pybytes()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.byte_hashes(self.starts, self.ends - self.starts)

    def byte_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of byte ranges in ``data``, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        first_chunks = chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_chunks = (
                chunks[starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_chunks)
            pending = pending[remaining_bytes > 8]
        ranges = zip(starts[pending].tolist(), lengths[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start : start + size])
            for start, size in ranges
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes

    def run_hashes(
        self, start_indices: np.ndarray, length: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Compute 64-bit hashes of the n-grams of ``length`` words at the given word indices.

        Uses a polynomial rolling hash over prefix sums, so the cost does not depend on n-gram
        length. Different seeds give independent hashes.
        """
        word_hashes = mix64(self.hashes + np.uint64(seed)) if seed else self.hashes
        base = int(GOLDEN_GAMMA) + 8 * seed
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), len(word_hashes))
        return mix64(
            (prefix_sums[start_indices + length] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, hashes and counts for each text's distinct ``size``-word shingles.

        A text with fewer than ``size`` words yields one shingle, or none if it has no words.
        """
        lengths = np.minimum(self.counts, size)
        text_indices, positions = enumerate_groups(
            np.where(lengths, self.counts - lengths + 1, 0)
        )
        return count_hashes(
            text_indices,
            self.run_hashes(
                self.bounds[text_indices] + positions, lengths[text_indices]
            ),
        )


def count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each hash per text in a slice. Return sorted text indices, rehashed values and counts.

    The text index and hash are packed into one sort key, which keeps 54 bits of the hash.
    """
    hash_bits = 64 - SLICE_ROW_BITS
    keys = np.sort(
        (text_indices.astype(np.uint64) << hash_bits) | (hashes >> SLICE_ROW_BITS)
    )
    bounds = find_run_bounds(keys)
    keys = keys[bounds[:-1]]
    return (
        (keys >> hash_bits).astype(np.int64),
        mix64(keys << SLICE_ROW_BITS),
        np.diff(bounds),
    )


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return texts.cast(pa.string()).fill_null("")


def lowercase_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(sanitize_texts(texts))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
