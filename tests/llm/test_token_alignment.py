"""Token alignment against a plain loop over each text's tokens."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from thermalake.llm.spans import piece_hashes
from thermalake.llm.token_alignment import align_tokens, byte_level_signs

TEXTS = [
    None, "", " ", "  two  spaces ", "plain words, plain words", "tabs\tand\n\nline\r\n breaks \n", "straße déjà 中文字 🙂 naïve",
    "a piece sign ▁ inside", "<|endoftext|> and <s> are text", "0123 456\x00\x01", "x" * 5000, "don't we'll I'M " * 300, "plain words, plain words",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    signs, found, counts = byte_level_signs(), [], collections.Counter()
    spell = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(signs[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [spell(i) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(None)
            continue
        ends = [{int(e): i for e, i in zip(np.cumsum([len(x) for x in side]), range(len(side)))} for side in (bytes_a, bytes_b)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        counts.update(links)
        found.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    highest = collections.Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (f[0], f[1], f[2], len(f[4]), sum(counts[p] == highest[p[1]] for p in f[4]), sum(counts[p] for p in f[4]), f[3]) if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


def test_alignment_against_a_plain_loop(spark, files):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pairs string").repartition(3)
    got = sorted(tuple(r) for r in align_tokens(docs, *files).collect())
    assert got == [(i, *row) for i, row in enumerate(brute(TEXTS, files))]
    assert [r[0] for r in got if not r[1]] == [0, 1, 7]


def test_more_text_than_is_encoded_at_once(spark, files):
    texts = [f"text {i} of many words " * 4000 for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(tuple(r) for r in align_tokens(docs, *files).collect()) == [(i, *row) for i, row in enumerate(brute(texts, files))]


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_long_words_that_collide_in_a_polynomial(spark):
    """Thue-Morse words have equal polynomials modulo 2**64 in every odd base."""
    word = np.array([bin(i).count("1") % 2 for i in range(4096)], np.uint32) + 97
    other = 195 - word
    values = np.concatenate([word, other])
    first, second = piece_hashes(values, np.array([0, 4096]), np.array([4096, 8192]))
    assert first != second
