"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The output matches the ``PRETOKENIZE_PATTERN`` regex. Whether a piece starts at a character depends
only on nearby characters, so all boundaries in a batch of texts are found at once with vectorized
operations.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.batches import sizes_to_bounds
from playmart.llm.words import sanitize_texts

# Split pattern of the 50k byte-level vocabularies, its contraction suffixes, and Unicode whitespace.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

OTHER, LETTER, NUMBER, WHITE = range(4)


def pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of UTF-8 pieces and the offsets that delimit each text's pieces."""
    strings = sanitize_texts(texts).to_pylist()
    joined = "".join(strings)
    text_starts = sizes_to_bounds([len(text) for text in strings])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    piece_starts = np.flatnonzero(_mark_piece_starts(code_points, text_starts))

    data = joined.encode()
    character_starts = np.flatnonzero(
        (np.frombuffer(data + b"\0", np.uint8) & 0xC0) != 0x80
    )
    offsets = character_starts[piece_starts].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.binary(), len(piece_starts) - 1, buffers)
    return pieces, np.searchsorted(piece_starts, text_starts)


def _mark_piece_starts(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a piece, plus a trailing end sentinel."""
    char_classes = _build_char_class_table().take(code_points)
    is_whitespace = char_classes == WHITE
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off a whitespace run's last character if text follows; a space prefixes the next piece.
    is_piece_start[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + len(suffix) + 1] = True
    return is_piece_start


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = code_points.tobytes().decode("utf-32-le").encode()
    offsets = sizes_to_bounds(
        1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    characters = pa.Array.from_buffers(pa.string(), len(code_points), buffers)
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    char_classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    char_classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    char_classes[[ord(character) for character in WHITESPACE]] = WHITE
    return char_classes
