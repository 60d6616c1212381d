"""Find benchmark items inside documents.

A window as long as an item slides to every place where the text shares a five-word shingle with an item of
that length; elsewhere no window could be similar. Windows and items get 64-bit SimHash fingerprints of their
words. A multi-index over eight 8-bit blocks finds every pair within 23 bits: two such fingerprints differ by at
most two bits in one block at least, so each item is entered under all values that near. Short items with changed
ends can lie over 11 bits away at a similarity of 0.8, hence the wide radius. Pairs found are then verified by the exact similarity of their shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.llm.joins import small_side
from thermalake.llm.words import let, text_of
from thermalake.session import materialize

WIDTH = 5
BLOCKS, BLOCK_BITS, RADIUS = 8, 8, 23


def plain_words(text: Column) -> Column:
    """Words in small letters without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none for fewer words."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]))
    return F.when(F.size(words) >= WIDTH, hashed).otherwise(F.array().cast("array<long>"))


def fingerprint(words: Column) -> Column:
    """The 64-bit SimHash of a bag of words: each bit is the majority of the words' hash bits."""

    def bits(hashes: Column) -> Column:
        ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b))
        majority = lambda b: F.when(2 * ones(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda found, b: found.bitwiseOR(majority(b)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), bits)


def _blocks(print_: Column) -> Column:
    return F.array(*[F.struct(F.lit(b).alias("block"), F.shiftright(print_, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value")) for b in range(BLOCKS)])


def _numbered(hashes: Column) -> Column:
    """Each shingle with its occurrence number, so that set sizes count repeated shingles too."""
    return F.transform(hashes, lambda h, i: F.struct(h.alias("h"), F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h)).alias("n")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_percent: int = 80, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``text_key``, ``word_start``, ``n_words`` and ``similarity`` for each item in a document.

    The best window of each document and item is returned if ``similarity`` (0 to 1) reaches ``least_percent``.
    Words are compared in small letters without punctuation. Items of under five words are never found; null
    texts hold nothing; repeated rows give a row each. ``text_key`` is the hash of the document's text.
    """
    items = benchmark.select("item_id", plain_words(text_of()).alias("words")).where(F.size("words") >= WIDTH)
    items = materialize(items.select("*", F.size("words").alias("length"), fingerprint(F.col("words")).alias("print"), shingle_hashes(F.col("words")).alias("shingles")), "items")
    places = items.select("length", F.posexplode("shingles").alias("at_item", "shingle")).distinct()

    keyed = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"), text_of().alias("text"))
    texts = keyed.select("text_key", plain_words(F.col("text")).alias("words"))
    shingles = texts.select("text_key", F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
    hits = shingles.join(small_side(materialize(places, "item-shingles"), broadcast_rows), "shingle")
    starts = hits.select("text_key", "length", F.greatest(F.col("at") - F.col("at_item"), F.lit(0)).alias("word_start")).distinct()
    starts = materialize(starts.groupBy("text_key").agg(F.collect_list(F.struct("word_start", "length")).alias("windows")), "windows")

    found = keyed.select("text_key", "text").join(small_side(starts, broadcast_rows), "text_key").distinct()
    windows = found.select("text_key", plain_words(F.col("text")).alias("words"), "windows").select("text_key", "words", F.explode("windows").alias("w"))
    windows = windows.select("text_key", "w.word_start", "w.length", F.slice("words", F.col("w.word_start") + 1, F.col("w.length")).alias("part"))
    windows = materialize(windows.select("text_key", "word_start", "length", fingerprint(F.col("part")).alias("print"), shingle_hashes(F.col("part")).alias("shingles")), "prints")

    near = docs.sparkSession.range(1 << BLOCK_BITS).where(F.bit_count("id") <= RADIUS // BLOCKS).select(F.col("id").alias("flip"))
    index = items.select("item_id", "length", F.col("print").alias("item_print"), F.explode(_blocks(F.col("print"))).alias("b")).join(F.broadcast(near), F.lit(True))
    index = index.select("item_id", "length", "item_print", F.col("b.block").alias("block"), F.col("b.value").bitwiseXOR(F.col("flip")).alias("value"))
    probes = windows.select("text_key", "word_start", "length", "print", F.explode(_blocks(F.col("print"))).alias("b")).select("*", "b.block", "b.value").drop("b")
    pairs = probes.join(index, ["length", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    pairs = pairs.select("text_key", "word_start", "length", "item_id").distinct()

    both = pairs.join(windows, ["text_key", "word_start", "length"]).join(items.select("item_id", F.col("shingles").alias("wanted")), "item_id")
    shared = F.size(F.array_intersect(_numbered(F.col("shingles")), _numbered(F.col("wanted"))))
    sized = both.select("text_key", "item_id", "word_start", "length", shared.alias("shared"), (F.size("shingles") + F.size("wanted") - shared).alias("either"))
    best = F.max(F.struct((F.col("shared") / F.col("either")).alias("similarity"), (-F.col("word_start")).alias("back"), "length"))
    leaks = sized.where(100 * F.col("shared") >= least_percent * F.col("either")).groupBy("text_key", "item_id").agg(best.alias("best"))
    leaks = materialize(leaks, "leaks")
    named = keyed.select("doc_id", "text_key").join(small_side(leaks, broadcast_rows), "text_key")
    return named.select("doc_id", "item_id", "text_key", (-F.col("best.back")).alias("word_start"), F.col("best.length").alias("n_words"), "best.similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = materialize(benchmark_leaks(docs, benchmark, **options).select(F.col("text_key").alias("_leak")).distinct(), "leaking-texts")
    return docs.join(small_side(leaks), F.xxhash64(text_of(docs["text"])) == F.col("_leak"), "left_anti")
