"""Vectorised work on the pieces of many texts at once: boundaries, 64-bit piece hashes, per-text sums.

A batch of texts is laid end to end in one numpy array. Pieces (words, pre-tokens, shingles) are given by
start and end offsets into it, so a whole Arrow batch costs a few array passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n, kept between calls and grown when needed."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def piece_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, short: int = 32) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every piece, equal for equal pieces wherever they lie.

    A polynomial modulo 2**64 serves for pieces of up to ``short`` values. Longer ones can be built to collide in
    it, so the few of them are hashed one by one.
    """
    n = len(values)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + np.uint64(0x1234567)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > short).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(values[starts[i] : ends[i]].tobytes())
    return hashes


def batches_of(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut texts 0..n into runs of about ``limit`` bytes; a longer text forms a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def sum_by_text(counts: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum of ``counts`` for each text, where ``owner`` holds each piece's text number."""
    return np.bincount(owner, weights=counts, minlength=n_texts).astype(np.int64)
