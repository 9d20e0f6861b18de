"""Byte pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is a canonical BPE encoding if and only if every adjacent pair of tokens is
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). This gives a
nondeterministic transducer that reads a token byte by byte and branches on where it ends. The
subset construction makes it deterministic: a state represents all viable candidate tokenizations,
and tokens are emitted as soon as all candidates share them. Lookahead depends on the vocabulary,
not on the text. The full automaton would be huge, so arcs are built lazily on first use.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa

from playmart.llm.batches import sizes_to_bounds, iter_slices

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
END = 256
ALPHABET_SIZE = 257

_LONG_PIECE_BYTES = 128
_BYTES_PER_RUN = 1 << 18

# Arcs are cached in a linear-probing hash table. One run cannot push its load factor above 2/3.
_HASH_SLOTS = 2_097_143
_HASH_MULTIPLIER = 1_296_109
MAX_ARCS = 600_000


class Transducer:
    """BPE encoder for text pieces. ``ranks`` gives each token's id and merge priority.

    A state holds the bytes read but not yet emitted. For each prefix of those bytes it stores the
    length of the last token in its encoding, enough to reconstruct every candidate's output. The
    cache is cleared at ``max_arcs`` arcs, which bounds memory without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(map(len, ranks)) > 255
        ):
            raise ValueError(
                "the vocabulary needs every single byte, and no token over 255 bytes"
            )
        self._ranks = ranks
        self._max_arcs = min(max_arcs, MAX_ARCS)
        prefixes = (token[:size] for token in ranks for size in range(1, len(token)))
        self._beginnings = {*ranks, *prefixes}
        self._is_encoding = lru_cache(maxsize=1 << 14)(self._merges_give)
        self._forget()

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._pending))

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each piece."""
        chunks = [
            self._run(pieces[rows])
            for rows in iter_slices(pieces, _BYTES_PER_RUN, len(pieces))
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _run(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode short pieces in one vectorized pass, and the few long pieces individually."""
        offsets = np.frombuffer(
            pieces.buffers()[1], np.int32, len(pieces) + 1, 4 * pieces.offset
        )
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        long_rows, short_rows = np.split(
            order, [np.count_nonzero(lengths > _LONG_PIECE_BYTES)]
        )
        long_tokens = [self._walk(pieces[i].as_py()) for i in long_rows]

        if len(self._targets) >= self._max_arcs:
            self._forget()
        starts = offsets[short_rows]
        lengths = lengths[short_rows]
        path_bounds = sizes_to_bounds(lengths + 1)
        states = np.zeros(len(short_rows), np.int64)
        path_arcs = np.empty(path_bounds[-1], np.int32)
        for step in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > step)
            arcs = self._look_up(
                states[:num_active] * ALPHABET_SIZE + data[starts[:num_active] + step]
            )
            path_arcs[path_bounds[:num_active] + step] = arcs
            states[:num_active] = np.frombuffer(self._targets, np.int32)[arcs]
        path_arcs[path_bounds[1:] - 1] = self._look_up(states * ALPHABET_SIZE + END)

        outputs = pa.ListArray.from_arrays(
            np.array(self._output_bounds), np.array(self._outputs)
        )
        short_tokens = concat_lists(outputs.take(path_arcs), path_bounds)
        return pa.concat_arrays(
            [pa.array(long_tokens, short_tokens.type), short_tokens]
        ).take(np.argsort(order))

    def _walk(self, piece: bytes) -> np.ndarray:
        state, token_ids = 0, array("i")
        for symbol in (*piece, END):
            if len(self._targets) >= self._max_arcs:
                pending = self._pending[state]
                sizes = self._last_sizes[state]
                self._forget()
                state = self._state(pending, sizes)
            arc = self._arc(state * ALPHABET_SIZE + symbol)
            token_ids += self._outputs[
                self._output_bounds[arc] : self._output_bounds[arc + 1]
            ]
            state = self._targets[arc]
        return np.array(token_ids)

    def _forget(self) -> None:
        """Clear all cached arcs and states, keeping only the start state."""
        self._states, self._pending, self._last_sizes = {b"": 0}, [b""], [b""]
        self._targets, self._outputs, self._output_bounds = (
            array("i"),
            array("i"),
            array("i", [0]),
        )
        self._slot_keys, self._slot_arcs = (
            array("i", [-1]) * _HASH_SLOTS,
            array("i", [0]) * _HASH_SLOTS,
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up arcs in bulk. Only keys not found in two probes fall back to a Python loop."""
        slot_keys = np.frombuffer(self._slot_keys, np.int32)
        slots = keys * _HASH_MULTIPLIER % _HASH_SLOTS
        misses = np.flatnonzero(slot_keys[slots] != keys)
        slots[misses] = (slots[misses] + 1) % _HASH_SLOTS
        misses = misses[slot_keys[slots[misses]] != keys[misses]]
        arcs = np.frombuffer(self._slot_arcs, np.int32)[slots]
        missed_keys, inverse = np.unique(keys[misses], return_inverse=True)
        arcs[misses] = np.array(
            [self._arc(key) for key in missed_keys.tolist()], np.int32
        )[inverse]
        return arcs

    def _arc(self, key: int) -> int:
        """Return the arc index for a packed (state, symbol) key, building the arc if needed."""
        slot = key * _HASH_MULTIPLIER % _HASH_SLOTS
        while self._slot_keys[slot] not in (key, -1):
            slot = (slot + 1) % _HASH_SLOTS
        if self._slot_keys[slot] != key:
            self._add_arc(*divmod(key, ALPHABET_SIZE))
            self._slot_keys[slot], self._slot_arcs[slot] = key, len(self._targets) - 1
        return self._slot_arcs[slot]

    def _add_arc(self, state: int, symbol: int) -> None:
        pending = self._pending[state]
        sizes = self._last_sizes[state]
        if symbol == END:
            emit_length = len(pending)
        else:
            pending, sizes, emit_length = self._read(pending + bytes([symbol]), sizes)
        self._targets.append(self._state(pending[emit_length:], sizes[emit_length:]))
        self._outputs.extend(self._ids(pending, sizes, emit_length))
        self._output_bounds.append(len(self._outputs))

    def _read(self, pending: bytes, sizes: bytes) -> tuple[bytes, bytes, int]:
        """Consume the last pending byte and find the last token boundary all candidates share."""
        candidate_starts = [
            i for i in range(len(pending)) if pending[i:] in self._beginnings
        ]
        last_start = next(
            i for i in candidate_starts if self._can_end(pending, sizes, i)
        )
        sizes += bytes([len(pending) - last_start])
        boundaries = set(candidate_starts)
        while len(boundaries) > 1:
            rightmost = max(boundaries)
            boundaries.remove(rightmost)
            boundaries.add(rightmost - sizes[rightmost - 1])
        return pending, sizes, boundaries.pop()

    def _state(self, pending: bytes, sizes: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._last_sizes.append(sizes)
        return state

    def _can_end(self, pending: bytes, sizes: bytes, start: int) -> bool:
        """Return whether ``pending[start:]`` is a token that can follow the preceding token."""
        token = pending[start:]
        if token not in self._ranks:
            return False
        if not start:
            return self._is_encoding(token)
        return self._is_encoding(pending[start - sizes[start - 1] : start], token)

    def _ids(self, pending: bytes, sizes: bytes, end: int) -> list[int]:
        token_ids = []
        while end:
            token_ids.append(self._ranks[pending[end - sizes[end - 1] : end]])
            end -= sizes[end - 1]
        return token_ids[::-1]

    def _merges_give(self, *tokens: bytes) -> bool:
        """Return whether BPE (lowest rank, leftmost first) rebuilds ``tokens`` from their bytes."""
        data, get_rank = b"".join(tokens), self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while (min_rank := min(pair_ranks, default=math.inf)) < math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return tuple(parts) == tokens


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``bounds`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


# Well-formed UTF-8 sequences (RFC 3629): lead bytes mapped to their continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: continuations
    for lead_bytes, continuations in _UTF8_SEQUENCES.items()
    for byte in lead_bytes
}


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder that buffers an incomplete trailing character.

    Tokens may end in the middle of a character. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return all newly completed characters.

        The decoder state is the continuation byte ranges still expected. A character has at most
        four bytes, so the last three bytes determine the state.
        """
        data = self._held + data
        expected, num_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        decode_end = len(data) - num_pending if expected else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for an incomplete character, else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
