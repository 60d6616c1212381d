"""Find stretches in which a text repeats itself word by word, and take their repeats out.

A run is a stretch of words with a period, as in ``a b a b a b a b``. Stretches that can hold one show in the distances
at which three words in a row come again; a suffix tree of such a stretch then gives its runs exactly. Texts are
worked on where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.memory import tidy
from thermalake.llm.suffix_tree import maximal_repetitions
from thermalake.llm.words import text_of

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def repeating_stretches(words: list[bytes], least: int, times: int) -> list[tuple[int, int]]:
    """Disjoint stretches (start, end) that hold every run whole, with the words beside it.

    In a run of period q, all three words in a row after the first q come again within q words. There are at least
    (times - 1) * q - 2 such places side by side, so their number bounds the period, and with it where the run begins.
    """
    n = len(words)
    if n < least:
        return []
    each = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    three = (each[:-2] * np.uint64(0x9E3779B97F4A7C15) + each[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + each[2:]
    order = np.argsort(three, kind="stable")
    again = np.flatnonzero(three[order[1:]] == three[order[:-1]])
    distance = np.full(n, n, np.int64)
    distance[order[again + 1]] = order[again + 1] - order[again]
    near = np.concatenate([[False], distance <= n // times, [False]])
    edges = np.flatnonzero(near[1:] != near[:-1])
    stretches: list[tuple[int, int]] = []
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        longest = (last - first + 2) // (times - 1)
        if distance[first:last].min() <= longest:
            start, end = max(0, first - longest - 1), min(n, last + 3)
            while stretches and start <= stretches[-1][1]:
                start = min(start, stretches.pop()[0])
            stretches.append((start, end))
    return stretches


def runs_of(words: list[bytes], least: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, in that order."""
    found = []
    for start, end in repeating_stretches(words, least, times):
        numbers: dict[bytes, int] = {}
        values = [numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]]
        found += [(start + s, length, period) for s, length, period in maximal_repetitions(values, least, times).tolist()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every document.

    ``runs`` holds each stretch of ``least`` words and ``times`` periods or more (4 and 3 at the lowest) that goes on
    as far as its smallest period holds: ``start`` (a word's number from 0), ``length`` and ``period`` in words, by
    start and period. ``collapsed`` is the text with only the first period of each run, its words joined by one space.
    Null and empty texts have no runs and collapse to an empty text; repeated rows keep a row each.
    """
    if least < 4 or times < 3:
        raise ValueError("runs have at least 4 words and 3 periods")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"].cast(pa.binary()):
                words = text.as_py().split()  # bytes split at the space and U+0009 to U+000D
                found = runs_of(words, least, times)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(words))
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.list_(RUN)), texts], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(tidy(work), schema)
