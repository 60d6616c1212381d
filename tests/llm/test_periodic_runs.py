"""Runs of repeated words against a search over all starts and periods."""

import random

import numpy as np
import pytest

from thermalake.llm.periodic_runs import find_runs, runs_of
from thermalake.llm.suffix_tree import SuffixTree, maximal_repetitions


def brute(words, least=6, times=4):
    found, n = {}, len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, times * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_common_extensions():
    rng = random.Random(2)
    for n in (1, 2, 7, 60):
        values = [rng.randint(1, 3) for _ in range(n)]
        tree = SuffixTree(values)
        i, j = (np.array(x) for x in zip(*[(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]))
        expected = [next((k for k in range(n) if max(a, b) + k >= n or values[a + k] != values[b + k]), n) for a, b in zip(i, j)]
        assert tree.common(i, j).tolist() == expected


def test_runs_against_all_starts_and_periods():
    rng = random.Random(4)
    for case in range(400):
        words = []
        for _ in range(rng.randint(0, 6)):
            root = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 5))]
            words += root * rng.randint(1, 7) + root[: rng.randint(0, 4)] + [b"w%d" % rng.randint(0, 30) for _ in range(rng.randint(0, 5))]
        assert runs_of(words, 6, 4) == brute(words), (case, words)
        if words:
            numbers = [sorted(set(words)).index(w) + 1 for w in words]
            assert [tuple(r) for r in maximal_repetitions(numbers, 4, 3).tolist()] == sorted(brute(words, 4, 3))


def test_documents(spark):
    texts = [None, "", " \n", "one", "x " * 6, "x\ty\n" * 4 + "x end", "é " * 5, "go on " * 30_000, "a b c a b c a b c a b c", "a b c a b c a b c a b c"]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, collapsed string, runs int").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()}
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([(0, 6, 1)], "x"), 5: ([(0, 9, 2)], "x y end"), 6: ([], "é é é é é"),
        7: ([(0, 60_000, 2)], "go on"), 8: ([(0, 12, 3)], "a b c"), 9: ([(0, 12, 3)], "a b c"),
    }
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, least=2)
