"""The document operations against brute force on small made-up texts, odd rows included."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from thermalake.llm import decontamination, mixing, near_duplicates, personal_data, quality_rules, secret_scan, sharding, tagger, token_counts, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "tun", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts of all lengths with null, empty, repeated and nearly equal ones; the last column clashes with a result's."""
    base = prose(1, 300)
    texts = [None, "", " \n\t", "one", "one two three", base, base, base.replace("ka", "KA", 3), base + " more", prose(2, 20_000)]
    texts += [prose(i, 60 + i) for i in range(10, 40)] + ["same line here\nsame line here\n" * 30]
    found = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], None, "x") for i, t in enumerate(texts)]
    return [*found, found[5], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_mix_meets_targets(spark, docs, rows):
    taken = mixing.assign_shards(docs.select("doc_id", "text", "source"), mixing.plan_mix(docs, n_shards=5)).collect()
    assert len(taken) == len(rows)
    sizes, got, target, largest = collections.Counter(), collections.Counter(), {}, collections.Counter()
    for r in taken:
        n = len(WORD.findall(r.text or ""))
        sizes[r.source] += n
        largest[r.source] = max(largest[r.source], n)
        got[r.source] += n * len(r.mix.shards)
        target[r.source] = r.mix.target
        assert len(r.mix.shards) <= 3
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    # A source comes as near as its documents, which are taken whole, let it.
    for source in sizes:
        own = [len(WORD.findall(r.text or "")) for r in taken if r.source == source]
        sums = {0}
        for n in own:
            sums |= {s + n for s in sums}
        part = target[source] % sizes[source]
        assert abs(got[source] - target[source]) <= min(abs(s - part) for s in sums) + 1 + 0.001 * target[source]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.mix.shards) for r in taken)


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, f"word {i}", "s", i, i, i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _n int, _at int, _block int, __shard int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_sums_nearest_to_a_target():
    rng = random.Random(8)
    for _ in range(200):
        sizes, wanted = [rng.randint(0, 50) for _ in range(8)], rng.randint(0, 300)
        chosen = mixing.nearest_sum(sizes, wanted)
        best = min(abs(wanted - sum(s for i, s in enumerate(sizes) if mask >> i & 1)) for mask in range(256))
        assert len(set(chosen)) == len(chosen) and abs(wanted - sum(sizes[i] for i in chosen)) == best
    assert abs(sum([10**9, 3 * 10**9, 5 * 10**9 + 7][i] for i in mixing.nearest_sum([10**9, 3 * 10**9, 5 * 10**9 + 7], 6 * 10**9)) - 6 * 10**9) < 10**6


def test_targets_and_quotas():
    assert mixing.source_targets([10, 10, 1000], [1, 2, 3]) == [30, 30, 960]
    quotas = np.array([7, 0, 100])
    split = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert split.shape == (6, 3) and (split.sum(axis=0) == quotas).all() and split.sum(axis=1).max() <= 18


def test_minimax_cuts_against_all_partitions():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(1, 9) for _ in range(7)]
        cuts = sharding.minimax_cuts(sizes, 3)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(8) for b in range(a, 8))
        assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)) == best


def test_shards_keep_copies_together_with_gapless_slots(docs, rows):
    got = sharding.assign_shards(docs, n_shards=4, rows_per_cell=5).select("text", "shard", "slot", "size").collect()
    assert len(got) == len(rows) and len({(r.shard, r.slot) for r in got}) == len(rows)
    per_text = collections.defaultdict(set)
    for r in got:
        per_text[r.text or ""].add(r.shard)
        assert r.size == len((r.text or "").encode()) + 8
    assert all(len(s) == 1 for s in per_text.values())
    for shard in {r.shard for r in got}:
        slots = [r.slot for r in got if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(spark):
    """Chains of edits made for this test, so that links lead on to texts that are not similar themselves."""
    rng, texts = random.Random(5), [None, "", "a b", "A b"]
    for g in range(12):
        words = prose(100 + g, 150).split()
        for _ in range(9):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = f"edit{rng.random()}"
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (4, 1024):
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, block_sets=block).collect()}
        assert [got[i].component_id for i in range(len(texts))] == label
        assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_row_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    texts = [r.text for r in kept.select("text").collect()]
    assert kept.columns == docs.columns
    assert sum(t is not None and t.lower().startswith(prose(1, 300)[:50].lower()) for t in texts) == 1
    assert texts.count(None) == 2 and texts.count("") == 1


def test_corpus_drops_near_copies_from_80_percent(spark):
    words = [f"word{i}" for i in range(204)]
    edited = [f"edit{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    first, second = " ".join(words), " ".join(edited)
    assert 0.81 < len(shingles(first) & shingles(second)) / len(shingles(first) | shingles(second)) < 0.83
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 1


def test_leaks_are_found_and_clean_texts_stay(spark, docs):
    items = [(1, prose(500, 30)), (2, prose(501, 12)), (3, None), (4, "too short"), (5, prose(500, 30))]
    near = items[0][1].split()
    near[-1] = "changed"
    leaking = [(900, f"{prose(7, 50)} {items[0][1].upper()}! {prose(8, 9)}"), (901, items[1][1]), (902, " ".join(near)), (903, prose(500, 15))]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(leaking, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for rows in (0, 1_000_000):
        found = decontamination.benchmark_leaks(texts, benchmark, broadcast_rows=rows).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (900, 5), (901, 2), (902, 1), (902, 5)}
    assert decontamination.without_leaks(texts, benchmark).count() == texts.count() - 3


def test_leaks_with_changed_ends_against_brute_force(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(24 + i % 30))) for i in range(150)]
    texts = []
    for i, item in items:
        words = item.split()
        for front, back in ((0, 2), (1, 1), (2, 0), (2, 2), (0, 4)):
            texts.append((10 * i + len(texts) % 5, " ".join(["new"] * front + words[front : len(words) - back] + ["end"] * back)))
    wanted = {(d, d // 10) for d, text in texts if 100 * len(shingles(text) & shingles(items[d // 10][1])) >= 80 * len(shingles(text) | shingles(items[d // 10][1]))}
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_secrets_and_ledger(spark, scratch_dir):
    """All credentials here are made up."""
    texts = ['é Password: "hunter22" x', "token=abc", "AKIA" + "Q7" * 9 + " " + "0af3" * 7, None, "plain", "token: token: abcdef", 'é Password: "hunter22" x']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = f"{scratch_dir}/ledger"
    for run in range(2):
        got = {r.doc_id: [(secret_scan.RULES[f.kind_no].kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan_secrets(docs, ledger).collect()}
        assert got[0] == got[6] == [("assign", 2, 21)]
        assert got[2] == [("access", 0, 22), ("hex", 23, 51)]
        assert got[1] == got[3] == got[4] == got[5] == []
        assert spark.read.parquet(ledger).count() == 6  # the second run adds nothing
    more = spark.createDataFrame([(1, texts[0]), (1, "token=abcdefg"), (1, "token=abcdefg"), (None, "token=abcdefg"), (None, "new"), (None, "new")], "doc_id long, text string")
    assert sorted(len(r.findings) for r in secret_scan.scan_secrets(more, ledger).collect()) == [0, 0, 1, 1, 1, 1]
    assert spark.read.parquet(ledger).count() == 8  # copies are scanned once, also rows that are equal in all columns


def test_quality_counts_against_brute_force(docs, rows):
    for r in quality_rules.judge_quality(docs).where("doc_id is not null").collect():
        text = next(t for i, t, *_ in rows if i == r.doc_id) or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


def test_quality_limits_follow_each_source(spark):
    """Made-up texts: words of 6 signs and no symbols in one source, of 9 signs and many symbols in the other."""
    text = lambda i, length, symbols: " ".join(("#" if k < symbols else "0") + f"{i * 100 + k:0{length - 1}d}" for k in range(60))
    usual = {"short": (6, 0), "long": (9, 20)}
    texts = [(1000 * s + i, text(i, *usual[source]), "en", source) for s, source in enumerate(usual) for i in range(220)]
    odd = [(5000, text(1, 9, 0), "en", "short"), (5001, text(1, 6, 4), "en", "short"), (5002, text(1, 9, 4), "en", "long")]
    judged = quality_rules.judge_quality(spark.createDataFrame(texts + odd, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {5000, 5001}


def test_tokens_match_the_library_and_survive_the_files(spark, docs, tokenizer, scratch_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    extra = [(50, "it's we'll  they're\n\n 's x'S 12a<|endoftext|>b Ᲊ 日本"), (51, "'" * 3)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    expected = sorted(((r.doc_id is not None, r.doc_id or 0), library.encode(r.text or "", add_special_tokens=False).ids) for r in texts.collect())
    counted = token_counts.token_counts(texts, tokenizer).collect()
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.n_tokens) for r in counted) == sorted((d, len(i)) for d, i in expected)
    token_files.write_token_files(texts, f"{scratch_dir}/tokens", tokenizer, end_id=2, segment_bytes=2000)
    stored = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    ids = [((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in stored]
    assert sorted(ids) == sorted((d, [*i, 2]) for d, i in expected) and [d for d, _ in ids] == sorted(d for d, _ in ids)
    assert [r.start for r in stored] == np.cumsum([0, *[r.n_tokens for r in stored]])[:-1].tolist()
    (one,) = token_files.read_token_files(spark, f"{scratch_dir}/tokens", [51]).collect()
    assert zlib.crc32(one.ids) == zlib.crc32(np.array([*library.encode("'''").ids, 2], "<u4").tobytes())


def test_token_dictionary_learns_from_all_of_a_text(spark, tokenizer, scratch_dir):
    """Two sets of texts that differ only after their first 300 characters."""
    hashes = set()
    for tail in (1, 2):
        texts = [(i, prose(i, 100)[:300] + prose(1000 * tail + i, 600)) for i in range(40)]
        path = f"{scratch_dir}/tail-{tail}"
        token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), path, tokenizer, end_id=2, sample_chars=300)
        hashes.add(spark.read.parquet(f"{path}/dictionary").first().hash)
    assert len(hashes) == 2


def test_toxicity_on_held_out_documents(spark, docs):
    """Made-up insults: words that only the texts labelled toxic hold."""
    rng = random.Random(9)
    make = lambda i, bad: " ".join([*prose(1000 + i, 80).split(), *(rng.choice(["grumbok", "zorvix"]) for _ in range(4 * bad))])
    texts = [(10_000 + i, make(i, i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(d, 1, int((d - 10_000) % 4 == 0)) for d, _ in texts[:400]] + [(None, None, None)], "doc_id long, quality int, toxic int")
    every = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    got = toxicity.judge_toxicity(every, labels).collect()
    assert len(got) == every.count()
    right = [r.kept == bool((r.doc_id - 10_000) % 4) for r in got if r.doc_id and r.doc_id >= 10_400]
    assert len(right) == 200 and sum(right) >= 196


def test_personal_data_base_spans_and_tagger(spark):
    """All addresses and numbers here are made up."""
    text = "é a.b@mail.example.com 10.0.0.256 10.0.0.25; 4111 1111 1111 1111, +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "4.0. and 12"), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    spans = [(personal_data.KINDS[s.kind_no], text[s.start : s.end]) for s in got[1].base]
    assert spans == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert not got[2].base and not got[3].base and not got[None].base


def test_tagger_learns_spans_of_held_out_texts():
    rng = np.random.default_rng(2)
    texts, labels = rng.integers(97, 123, (600, 24)), np.zeros((600, 24), np.int64)
    for i, at in enumerate(rng.integers(0, 18, 600)):
        texts[i, at : at + 5], labels[i, at : at + 5] = rng.integers(48, 58, 5), 1
    weights = tagger.train(texts[:500], labels[:500], 2, steps=60)
    assert (tagger.decode(weights, texts[500:]) == labels[500:]).mean() > 0.98


def test_empty_tables(spark, tokenizer, scratch_dir):
    none = spark.createDataFrame([], COLUMNS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    token_files.write_token_files(none, f"{scratch_dir}/none", tokenizer, end_id=2)
    results = [
        mixing.mixed_documents(none), sharding.assign_shards(none), near_duplicates.without_near_duplicates(none), decontamination.without_leaks(none, benchmark),
        secret_scan.scan_secrets(none, f"{scratch_dir}/ledger"), quality_rules.judge_quality(none), token_counts.token_counts(none, tokenizer),
        token_files.read_token_files(spark, f"{scratch_dir}/none"), toxicity.judge_toxicity(none, labels), personal_data.find_personal_data(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
