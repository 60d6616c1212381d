"""Sets of five-word shingles for whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from thermalake.llm.spans import batches_of, mix, piece_hashes, utf8_buffer

WIDTH = 5
#: A shingle is known by 52 bits of its hash; the other 12 bits of a sort key number the texts of a run.
HASH_BITS = 52
RUN_TEXTS = 1 << (64 - HASH_BITS)

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[[*range(9, 14), 32]] = False


def _shingles(words: np.ndarray, owner: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle; a text of fewer words has its whole sequence as one."""
    firsts = np.cumsum(per_text) - per_text
    full = np.flatnonzero(owner[WIDTH - 1 :] == owner[: len(owner) - WIDTH + 1]) if len(owner) >= WIDTH else np.zeros(0, np.int64)
    hashes, owners = sum((words[full + k] * _PLACES[k] for k in range(WIDTH)), np.zeros(len(full), np.uint64)), owner[full]
    parts, whose = [hashes], [owners]
    for n in range(1, WIDTH):
        short = np.flatnonzero(per_text == n)
        parts.append(sum((words[firsts[short] + k] * _PLACES[k] for k in range(n)), np.full(len(short), n, np.uint64)))
        whose.append(short)
    return mix(np.concatenate(parts)), np.concatenate(whose)


def shingle_sets(column: pa.Array, run_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, for runs of texts ``first`` to ``last``: their hashes and sizes.

    Hashes come in the order of the texts; ``sizes`` has one entry for each text, 0 without words. ASCII
    capitals count as small letters.
    """
    data, offsets = utf8_buffer(column)
    for begin, end in batches_of(offsets, run_bytes):
        for first in range(begin, end, RUN_TEXTS):
            last = min(end, first + RUN_TEXTS)
            raw = _LOWER[data[offsets[first] : offsets[last]]]
            at = offsets[first : last + 1] - offsets[first]
            inside = np.zeros(len(raw) + 2, bool)
            inside[1:-1] = _IS_WORD[raw]
            cut = np.zeros(len(raw) + 1, bool)
            cut[at] = True
            starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
            owner = np.searchsorted(at[:-1], starts, side="right") - 1
            hashes, whose = _shingles(piece_hashes(raw, starts, ends), owner, np.bincount(owner, minlength=last - first))
            keys = np.unique((whose.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
            sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=last - first)
            yield first, last, keys & np.uint64((1 << HASH_BITS) - 1), sizes


def overlaps(column: pa.Array, columns_at_once: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that each pair of texts shares (a square matrix), and the size of each text's set.

    The counts are a product of the texts-by-shingles matrix with itself, over the shingles that at least two
    texts hold.
    """
    hashes, sizes = (np.concatenate(x) for x in zip(*[(h, n) for _, _, h, n in shingle_sets(column)]))
    _, place, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    number = np.cumsum(seen > 1) - 1
    common = seen[place] > 1
    rows, places = np.repeat(np.arange(len(sizes)), sizes)[common], number[place[common]]
    order = np.argsort(places, kind="stable")
    rows, places = rows[order], places[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, columns_at_once):
        a, b = np.searchsorted(places, [first, first + columns_at_once])
        part = np.zeros((len(sizes), columns_at_once), np.float32)
        part[rows[a:b], places[a:b] - first] = 1
        shared += part @ part.T
    return shared.astype(np.int64), sizes
