"""Align the tokens of two vocabularies over the same texts, and count which ids end together.

Both tokenizers cut the bytes of a text; where both have a cut, a group of tokens ends, and its last two tokens are
linked. Most groups are one token of each kind with the same bytes. Those need only the first one's id: an identity
map, made once from the vocabularies, gives the other, and their counts fit a vector as long as the vocabulary. Only
the pairs of the other groups are shuffled.

Two tokens that end together end in the same bytes, so one's bytes are a suffix of the other's. There are at most as
many such pairs as the entries of both vocabularies have bytes (well under a million), whatever the corpus: all counts
fit every task.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.memory import tidy
from thermalake.llm.piece_encoder import PieceEncoder
from thermalake.llm.sentence_pieces import SPACE, SentencePieceEncoder
from thermalake.llm.spans import utf8_buffer
from thermalake.llm.words import text_of
from thermalake.session import materialize


def byte_level_signs() -> dict[str, int]:
    """The sign by which byte-level vocabularies write each byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def objects(values: list) -> np.ndarray:
    found = np.empty(len(values), object)
    found[:] = values
    return found


#: Bytes of text that both encoders take at once, so that their runs hold the same texts.
RUN_BYTES = 1 << 18


class TokenPair:
    """Two encoders with the bytes of their tokens, and the identity map from the first's ids to the second's."""

    def __init__(self, byte_bpe: str, sentence_pieces: str):
        self.a = PieceEncoder(byte_bpe, run_bytes=RUN_BYTES, plain_specials=True)
        self.b = SentencePieceEncoder(sentence_pieces, run_bytes=RUN_BYTES)
        signs, vocabulary = byte_level_signs(), self.a.tokenizer.get_vocab()
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            bytes_a[i] = bytes(signs[c] for c in token)
        model = self.b.model
        single = [model.is_byte(i) for i in range(len(self.b.pieces))]
        bytes_b = [bytes([int(p[3:5], 16)]) if s else p.replace(SPACE, " ").encode() for p, s in zip(self.b.pieces, single)]
        by_bytes: dict[bytes, int] = {}
        for i in sorted(range(len(bytes_b)), key=lambda i: single[i]):
            by_bytes.setdefault(bytes_b[i], i)
        self.same = np.array([by_bytes.get(x, -1) for x in bytes_a], np.int64)
        self.bytes = objects(bytes_a), objects(bytes_b)
        self.lengths = tuple(np.array([len(x) for x in side], np.int64) for side in (bytes_a, bytes_b))
        longest = max(len(bytes_a), len(bytes_b))
        self.written = {end: objects([f"{i}{end}" for i in range(longest)]) for end in ",|;"}

    @property
    def size_b(self) -> int:
        return len(self.bytes[1])

    def align(self, column: pa.Array) -> Iterator[AlignedRun]:
        """Align texts, each given with a space before it."""
        column = column.cast(pa.large_string())
        data, offsets = utf8_buffer(column)
        for a, b in zip(self.a.encode(column, with_ids=True), self.b.encode(column, with_ids=True), strict=True):
            bounds = offsets[a.first : a.last + 1]
            text = data[bounds[0] : bounds[-1]].tobytes()
            whole = self._spell(text, bounds - bounds[0], a, 0) & self._spell(text, bounds - bounds[0], b, 1) & (np.diff(bounds) > 1)
            yield self._aligned(a, b, whole)

    def _spell(self, text: bytes, bounds: np.ndarray, run, side: int) -> np.ndarray:
        """Which texts the tokens spell exactly."""
        tokens = self.bytes[side][run.ids]
        if b"".join(tokens.tolist()) == text:
            return np.ones(len(run.counts), bool)
        until = np.concatenate([[0], np.cumsum(run.counts)])
        return np.array([b"".join(tokens[s:e].tolist()) == text[x:y] for s, e, x, y in zip(until, until[1:], bounds, bounds[1:])], bool)

    def _aligned(self, a, b, whole: np.ndarray) -> AlignedRun:
        n = len(whole)
        counts = [np.where(whole, run.counts, 0) for run in (a, b)]
        ids_a, ids_b = (run.ids[np.repeat(whole, run.counts)].astype(np.int64) for run in (a, b))
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        # Groups: the last token of each kind, and the text.
        at_b = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at_b] == ends_a) if len(ends_a) else np.zeros(0, np.int64)
        last_b = at_b[last_a]
        owner = np.repeat(np.arange(n), counts[0])[last_a]
        groups = np.bincount(owner, minlength=n)

        link_a, link_b = ids_a[last_a], ids_b[last_b]
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        plain = alone & (self.same[link_a] == link_b)
        pairs = link_a * self.size_b + link_b

        # Written out: each group's tokens of the first kind, then those of the second.
        line = np.empty(len(ids_a) + len(ids_b), object)
        group_a = np.searchsorted(last_a, np.arange(len(ids_a)))
        group_b = np.searchsorted(last_b, np.arange(len(ids_b)))
        place_a = np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(ids_b)) + last_a[group_b] + 1
        line[place_a], line[place_b] = self.written[","][ids_a], self.written[","][ids_b]
        line[place_a[last_a]], line[place_b[last_b]] = self.written["|"][link_a], self.written[";"][link_b]
        until = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        digests = [hashlib.sha256("".join(line[s:e].tolist())[:-1].encode()).hexdigest() if e > s else "" for s, e in zip(until, until[1:])]
        split = lambda values, chosen, kind: packed(values[chosen], np.bincount(owner[chosen], minlength=n), kind)
        return AlignedRun(a.first, a.last, *counts, groups, digests, split(link_a, plain, PLAIN), split(pairs, ~plain, PAIR))


@dataclass
class AlignedRun:
    """Texts ``first`` to ``last`` (exclusive): tokens of both kinds, groups, their digest, and the links.

    ``plain`` holds the first id of each link whose group is two tokens of the same bytes, ``pairs`` the others as
    one number; both are ``packed``.
    """

    first: int
    last: int
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    plain: pa.Array
    pairs: pa.Array


#: How links are stored: ids and pairs of ids.
PLAIN, PAIR = np.dtype("<i4"), np.dtype("<i8")


def packed(values: np.ndarray, sizes: np.ndarray, kind: np.dtype) -> pa.Array:
    """Runs of numbers, one for each text, as binary values, which pass through Spark whole."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * kind.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(kind))])


def unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column in a row, and where each text's begin and end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // kind.itemsize
    data = column.buffers()[2]
    values = np.frombuffer(data, kind, count=offsets[-1]) if data is not None and len(column) else np.zeros(0, kind)
    return values[offsets[0] :], offsets - offsets[0]


@functools.lru_cache(maxsize=1)
def token_pair(byte_bpe: str, sentence_pieces: str) -> TokenPair:
    """The two vocabularies, kept for the life of the Python worker."""
    return TokenPair(byte_bpe, sentence_pieces)


def align_texts(docs: DataFrame, byte_bpe: str, sentence_pieces: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, and the links as ``plain`` and ``pairs``, written once."""
    id_kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "plain", "pairs"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pair(byte_bpe, sentence_pieces)
        for batch in batches:
            for run in both.align(batch["text"]):
                ids = batch["doc_id"].slice(run.first, run.last - run.first)
                numbers = [pa.array(x, pa.int64()) for x in (run.n_a, run.n_b, run.n_groups)]
                yield pa.RecordBatch.from_arrays([ids, *numbers, pa.array(run.digests, pa.string()), run.plain, run.pairs], names)

    schema = f"doc_id {id_kind.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, plain binary, pairs binary"
    return materialize(docs.select("doc_id", F.concat(F.lit(" "), text_of()).alias("text")).mapInArrow(tidy(work), schema), "aligned-texts")


def plain_counts(aligned: DataFrame) -> DataFrame:
    """``id``, ``n``: how often each id of the first vocabulary was linked to its identical token.

    Every task adds its links to one vector and hands on its entries: at most a vocabulary of rows for each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(unpacked(batch["plain"], PLAIN)[0])
            if len(here) > len(total):
                here, total = total, here
            total[: len(here)] += here
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return aligned.select("plain").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n``: how often the tokens of each other link ended together; counted in each batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(unpacked(batch["pairs"], PAIR)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


@dataclass
class LinkCounts:
    """Corpus-wide counts of links, and which of them are the highest of their second id."""

    plain: np.ndarray
    plain_best: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    pair_best: np.ndarray


def link_counts(aligned: DataFrame, byte_bpe: str, sentence_pieces: str) -> LinkCounts:
    """Count the links of all texts; the tables that reach the driver are bounded by the vocabularies."""
    both = token_pair(byte_bpe, sentence_pieces)
    columns = lambda table: [c.to_numpy() for c in table.toArrow().columns]
    ids, n = columns(plain_counts(aligned))
    pairs, often = columns(pair_counts(aligned).orderBy("pair"))
    plain = np.zeros(len(both.same), np.int64)
    plain[ids] = n
    # A pair can occur both ways: alone in its group, and at the end of a larger one.
    same_pairs = np.arange(len(both.same)) * both.size_b + both.same
    in_pairs = np.minimum(np.searchsorted(pairs, same_pairs), max(len(pairs) - 1, 0))
    shared = np.flatnonzero((pairs[in_pairs] == same_pairs) & (both.same >= 0)) if len(pairs) else np.zeros(0, np.int64)
    plain[shared] += often[in_pairs[shared]]
    often = often.copy()
    often[in_pairs[shared]] = plain[shared]

    highest = np.zeros(both.size_b, np.int64)
    known = both.same >= 0
    np.maximum.at(highest, both.same[known], plain[known])
    np.maximum.at(highest, pairs % both.size_b, often)
    return LinkCounts(plain, known & (plain == highest[both.same]), pairs, often, often == highest[pairs % both.size_b])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def align_tokens(docs: DataFrame, byte_bpe: str, sentence_pieces: str) -> DataFrame:
    """How the tokens of every document align, with ``count_sum`` and ``n_best`` from counts over all documents.

    ``byte_bpe`` is a tokenizers JSON file with byte-level BPE, ``sentence_pieces`` a SentencePiece model; every
    executor can read both. A text is encoded with a space before it, special tokens count as plain text. Returns
    ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``; ``n_links``; ``n_best``, the links whose count is the
    highest of their second id; ``count_sum``, the counts of all links added up; ``groups_sha256``. Null and empty
    texts, and texts that one of the tokenizers doesn't spell byte by byte, have zeros and an empty digest.
    Repeated rows keep a row each and count each time.
    """
    aligned = align_texts(docs, byte_bpe, sentence_pieces)
    counts = docs.sparkSession.sparkContext.broadcast(link_counts(aligned, byte_bpe, sentence_pieces))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        for batch in batches:
            (ids, ends), (pairs, pair_ends) = unpacked(batch["plain"], PLAIN), unpacked(batch["pairs"], PAIR)
            at = np.searchsorted(known.pairs, pairs)
            best = _sums(known.plain_best[ids], ends) + _sums(known.pair_best[at], pair_ends)
            total = _sums(known.plain[ids], ends) + _sums(known.pair_counts[at], pair_ends)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_a"], batch["n_b"], batch["n_groups"], batch["n_groups"], pa.array(best, pa.int64()), pa.array(total, pa.int64()), batch["groups_sha256"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    columns = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(score, columns)
