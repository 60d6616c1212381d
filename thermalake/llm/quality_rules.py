"""Quality rules whose limits adapt to each language and source.

Four measures of a text are compared with limits taken from quantile sketches of its language and source. A
sketch counts values by logarithmic buckets: sketches merge by adding counts, do not depend on row order, and
give any quantile within 4 %. Groups with few documents use the sketch of their language, or of all
documents, by merging.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalake.llm.words import BLANKS, let, text_of, words_of
from thermalake.session import materialize


@dataclass(frozen=True)
class Measure:
    """A share of a text (an SQL expression)."""

    name: str
    share: str


def text_features(text: Column, words: Column) -> dict[str, Column]:
    """Counts over a whole text, given its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside a window of ``width`` words that the text holds at least twice.

    Sorting the windows' 64-bit hashes, each with its place, brings equal windows together.
    """

    def windows(w: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("hash"), i.alias("at"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - width), window))

    def covered(found: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        repeated = F.filter(found, lambda x, j: same(x, F.get(found, j + 1)) | same(x, F.get(found, j - 1)))
        return let(F.sort_array(repeated["at"]), lengths)

    def lengths(places: Column) -> Column:
        to_next = F.transform(places, lambda x, j: F.least(F.lit(width), F.get(places, j + 1) - x))
        return F.aggregate(to_next, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(words) >= width, let(windows(words), covered)).otherwise(F.lit(0))


MEASURES = (
    Measure("symbols", "n_symbols / n_words"),
    Measure("word_length", "word_chars / n_words"),
    Measure("dup_lines", "n_dup_lines / n_words"),
    Measure("repeats", "n_repeat_words / n_words"),
)

_STEP = math.log(1.04)


def _bucket(value: Column) -> Column:
    """The sketch bucket of a value: 0 for 0, else its logarithm in steps of 4 %."""
    return F.when(value > 0, F.greatest(F.lit(1), F.ceil(F.log(value / 1e-4) / _STEP))).otherwise(0).cast("int")


def _bucket_value(bucket: Column) -> Column:
    """The upper end of a bucket, so that a limit never cuts through the bucket it comes from."""
    return F.when(bucket > 0, 1e-4 * F.exp(bucket * _STEP)).otherwise(0.0)


def sketch_limits(features: DataFrame, least_docs: int = 200, spread: float = 4.0) -> DataFrame:
    """Limits for each language and source: the upper quartile plus ``spread`` times the group's usual distance.

    That is the quartile range or the mean distance from the median, whichever is larger: most texts have no
    symbols or repeated lines at all, which makes both quartiles 0. With a spread of 4, equal outliers lie above
    the limit as long as they are under a quarter of the group.

    Returns ``lang``, ``source`` and a column for each measure. A group with under ``least_docs`` documents
    takes the limits of its language, and a language with so few those of all documents.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("measure"), _bucket(F.expr(m.share)).alias("bucket")) for i, m in enumerate(MEASURES)])
    sketches = features.where("n_words > 0").select("lang", "source", F.explode(pairs).alias("x")).groupBy("lang", "source", "x.measure", "x.bucket").count()
    sketches = materialize(sketches, "quality-sketches")

    def limits(*by: str) -> DataFrame:
        merged = sketches.groupBy(*by, "measure", "bucket").agg(F.sum("count").alias("n"))
        group = Window.partitionBy(*by, "measure")
        ranked = merged.select("*", F.sum("n").over(group.orderBy("bucket")).alias("upto"), F.sum("n").over(group).alias("total"))
        quartile = lambda k: _bucket_value(F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("bucket"))).over(group))
        ranked = ranked.select("*", *[quartile(k).alias(name) for k, name in enumerate(("low", "middle", "high"), 1)])
        distance = F.sum(F.col("n") * F.abs(_bucket_value(F.col("bucket")) - F.col("middle"))) / F.first("total")
        found = ranked.groupBy(*by, "measure", "low", "high").agg(distance.alias("distance"), F.first("total").alias("docs"))
        limit = F.col("high") + spread * F.greatest(F.col("high") - F.col("low"), F.col("distance"))
        columns = [F.max(F.when(F.col("measure") == i, limit)).alias(m.name) for i, m in enumerate(MEASURES)]
        return found.where(F.col("docs") >= (least_docs if by else 0)).groupBy(*by).agg(F.struct(*columns).alias("limits_" + str(len(by))))

    keys = sketches.select("lang", "source").distinct()
    by_lang, by_both, overall = limits("lang"), limits("lang", "source"), limits()
    joined = (
        keys.alias("k")
        .join(by_both.alias("b"), F.col("k.lang").eqNullSafe(F.col("b.lang")) & F.col("k.source").eqNullSafe(F.col("b.source")), "left")
        .join(by_lang.alias("l"), F.col("k.lang").eqNullSafe(F.col("l.lang")), "left")
        .join(F.broadcast(overall), F.lit(True), "left")
    )
    return joined.select("k.lang", "k.source", F.coalesce("limits_2", "limits_1", "limits_0").alias("limits"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``text_features``, ``base_failed`` and ``kept`` for every document.

    A text fails the base rule with under 50 words, or when over half of its words lie in repeated windows.
    Beyond that it is kept when every measure is within the limits of its language and source. Null languages
    and sources are groups of their own; null texts have no words and fail.
    """
    split = docs.select("doc_id", "lang", "source", text_of().alias("text")).withColumn("words", words_of(F.col("text")))
    features = materialize(
        split.select("doc_id", "lang", "source", *[c.alias(n) for n, c in text_features(F.col("text"), F.col("words")).items()]), "quality-features"
    )
    limits = sketch_limits(features).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.expr(m.share) <= F.col("limits")[m.name]
    joined = features.join(limits, features["lang"].eqNullSafe(limits["_lang"]) & features["source"].eqNullSafe(limits["_source"]), "left")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"))
