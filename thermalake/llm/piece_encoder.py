"""Byte-level BPE encoding that runs the tokenizer once per distinct pre-token instead of once per text.

A tokenizer with the plain byte-level split encodes every pre-token on its own, so the ids of a text are the
ids of its pre-tokens in a row. Each Python worker keeps what it has encoded in sorted arrays keyed by the
pre-token's hash; texts are then looked up, never re-encoded. Texts for which this would not be exact (they
hold an added token's string, or code points newer than this Python's Unicode tables) go through the library
whole, as does everything under a tokenizer with other settings.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from thermalake.llm.pretokens import UNASSIGNED, character_classes, pretoken_starts
from thermalake.llm.spans import batches_of, piece_hashes, sum_by_text, utf8_buffer


@dataclass
class EncodedRun:
    """Texts ``first`` to ``last`` (exclusive) of a batch: tokens per text, and all ids in a row if asked for."""

    first: int
    last: int
    counts: np.ndarray
    ids: np.ndarray | None


class PieceEncoder:
    """Encodes string columns with one tokenizer file; ``keep`` bounds the remembered pre-tokens.

    With ``plain_specials`` the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, keep: int = 500_000, run_bytes: int = 1 << 18, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec["added_tokens"] if not (plain_specials and t["special"])]
        split = spec["pre_tokenizer"] or {}
        self.by_piece = (
            spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and not split["add_prefix_space"]
            and split.get("use_regex", True)
        )
        self.keep, self.run_bytes = keep, run_bytes
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pre-tokens and merge them into the sorted arrays."""
        if len(self.keys) + len(keys) > self.keep:
            self._forget()
        coded = self._encode_pieces(pieces)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(lengths.sum()))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.insert(self.begins, at, begins)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, flat])

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _starts(self, points: np.ndarray, kind: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where pieces start in texts laid end to end."""
        return pretoken_starts(points, kind, text_starts)

    def _look_up(self, text: str, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The row of each pre-token in the sorted arrays, after encoding those not seen before."""
        distinct, sample, back = np.unique(hashes, return_index=True, return_inverse=True)

        def find() -> tuple[np.ndarray, np.ndarray]:
            at = np.searchsorted(self.keys, distinct)
            inside = np.minimum(at, max(len(self.keys) - 1, 0))
            return at, (self.keys[inside] == distinct) if len(self.keys) else np.zeros(len(distinct), bool)

        at, known = find()
        if not known.all():
            if len(self.keys) + np.count_nonzero(~known) > self.keep:
                self._forget()
                known[:] = False
            new = sample[~known]
            self._learn(distinct[~known], [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            at, _ = find()
        return at[back]

    def _whole(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, column: pa.Array, with_ids: bool) -> Iterator[EncodedRun]:
        """Encode a string column (null as the empty text) in runs of about ``run_bytes``."""
        data, offsets = utf8_buffer(column)
        for first, last in batches_of(offsets, self.run_bytes):
            raw = data[offsets[first] : offsets[last]]
            text = raw.tobytes().decode("utf-8")
            n = last - first
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets[first : last + 1] - offsets[first]]
            kind = character_classes()[points]
            whole = np.zeros(n, bool)
            if not self.by_piece:
                whole[:] = True
            else:
                odd = np.flatnonzero(kind == UNASSIGNED)
                whole[np.searchsorted(chars[:-1], odd, side="right") - 1] = True
                if any(a in text for a in self.added):
                    bounds = chars.tolist()
                    whole |= [any(text.find(a, s, e) >= 0 for a in self.added) for s, e in zip(bounds, bounds[1:])]
            if whole.all():
                coded = [self._whole(text[a:b]) for a, b in zip(chars[:-1].tolist(), chars[1:].tolist())]
                yield EncodedRun(first, last, np.fromiter(map(len, coded), np.int64, n), np.concatenate(coded) if with_ids else None)
                continue
            starts = self._starts(points, kind, chars[:-1])
            ends = np.append(starts[1:], len(points))
            rows = self._look_up(text, starts, ends, piece_hashes(points, starts, ends))
            lengths = self.lengths[rows]
            owner = np.searchsorted(chars[:-1], starts, side="right") - 1
            counts = sum_by_text(lengths, owner, n)
            ids = None
            if with_ids:
                before = np.cumsum(lengths) - lengths
                ids = self.ids[np.repeat(self.begins[rows] - before, lengths) + np.arange(int(lengths.sum()))]
            if whole.any():
                until = np.cumsum(counts)
                parts, at = [], 0
                for i in np.flatnonzero(whole):
                    coded = self._whole(text[chars[i] : chars[i + 1]])
                    if with_ids:
                        parts += [ids[at : until[i] - counts[i]], coded]
                        at = until[i]
                    counts[i] = len(coded)
                if with_ids:
                    ids = np.concatenate([*parts, ids[at:]])
            yield EncodedRun(first, last, counts, ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    return PieceEncoder(path)
