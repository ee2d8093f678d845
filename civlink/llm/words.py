"""Words and word shingles of a text as 64-bit hashes, computed with array operations.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Equal words have equal hashes in every process
and on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# A word as a regular expression, for Spark's and Python's engines alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WORD_FLAGS = bytes(code not in (0x20, *range(0x09, 0x0E)) for code in range(256))
# Texts are hashed in pieces of about this many bytes, which bounds the working arrays.
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.uint64(0xC2B2AE3D27D4EB4F)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:size], _powers["down"][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that each output bit looks random."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _pieces(raw: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(raw):
        cut = _SPACE.search(raw, start + _PIECE_BYTES)
        end = cut.start() if cut else len(raw)
        yield raw[start:end]
        start = end


def _piece_hashes(raw: bytes) -> np.ndarray:
    flags = np.frombuffer(b" ".join((b"", raw, b"")).translate(_WORD_FLAGS), np.bool_)
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw) + 1)
    codes = np.frombuffer(raw, np.uint8).astype(np.uint64)
    codes += np.uint64(1)
    codes *= up[:-1]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(raw: bytes) -> np.ndarray:
    """The hash of each word of a UTF-8 text, in order."""
    if len(raw) <= _PIECE_BYTES:
        return _piece_hashes(raw)
    return np.concatenate([_piece_hashes(piece) for piece in _pieces(raw)])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` words; of the whole sequence when it is shorter."""
    count = len(words) - width + 1
    if not len(words):
        return words
    if count < 1:
        width, count = len(words), 1
    folded = words[:count].copy()
    for i in range(1, width):
        folded *= _ORDER
        folded += words[i : i + count]
    return mix(folded)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
