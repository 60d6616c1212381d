"""Find credentials in texts, with a ledger so that no text is scanned twice under the same rules.

Texts are addressed by their SHA-256. The ledger holds one row for each text and rule version already scanned,
with what was found. A run scans only the texts that the ledger lacks for the current rules, each of them once
however many documents repeat it, adds them, and joins the findings back to every document.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalake.llm.joins import small_side
from thermalake.llm.words import text_of
from thermalake.session import materialize


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when group ``value`` has at least ``least`` characters."""

    kind: str
    pattern: str
    value: int
    least: int


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
)
RULES = BASE_RULES + MORE_RULES

FINDINGS = "array<struct<start:long,kind_no:int,end:long>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger at ``path``; empty before the first run."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _hits(text: Column, number: int, rule: Rule) -> Column:
    """Lengths of one rule's matches, of their values, and of the stretches before them."""
    pattern = F.lit(rule.pattern)
    lengths = lambda found: F.transform(found, F.char_length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    return F.when(
        F.regexp_like(text, pattern),
        F.struct(
            F.lit(number).alias("kind_no"),
            F.lit(rule.least).alias("least"),
            F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), lengths(matches).alias("match"), lengths(values).alias("value")).alias("parts"),
        ),
    )


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of each ``blob``, ordered by start and rule; spans count code points, end exclusive.

    One pass reads the texts and keeps lengths only; running sums of them give the positions.
    """
    raw = texts.select("blob", F.array_compact(F.array(*[_hits(F.col("text"), i, r) for i, r in enumerate(rules)])).alias("hits"))
    raw = materialize(raw, "secret-hits")
    parts = raw.select("blob", F.explode("hits").alias("hit")).select("blob", "hit.kind_no", "hit.least", F.posexplode("hit.parts").alias("at", "part"))
    upto = Window.partitionBy("blob", "kind_no").orderBy("at")
    ends = F.sum(F.col("part.gap") + F.coalesce("part.match", F.lit(0))).over(upto)
    spans = parts.select("blob", "kind_no", "least", "part", ends.cast("long").alias("end")).where(F.col("part.value") >= F.col("least"))
    found = spans.groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("part.match")).alias("start"), "kind_no", "end"))).alias("findings")
    )
    return raw.select("blob").join(found, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def _unseen_texts(docs: DataFrame, known: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``blob, text`` of every text that ``known`` lacks, once each.

    Ids and hashes alone tell which texts have copies or are known. Only those are looked up; all others are scanned
    where they lie. Texts move between tasks if the list has over ``most_rows`` rows, and otherwise only one of each
    group of copies does.
    """
    hashes = docs.groupBy("blob").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    hashes = hashes.join(known.select("blob", F.lit(True).alias("seen")), "blob", "left")
    listed = materialize(hashes.where("copies > 1 OR seen").select("blob", "first_id", F.coalesce("seen", F.lit(False)).alias("seen")), "known-secrets")
    placed = docs.join(small_side(listed, most_rows), "blob", "left")
    chosen = placed.where(~F.col("seen") & docs["doc_id"].eqNullSafe(F.col("first_id"))).select("blob", "text").distinct()
    return placed.where("seen IS NULL").select("blob", "text").unionByName(chosen)


def _findings(known: DataFrame, most_spans: int = 1_000_000) -> DataFrame:
    """The texts in which something was found, marked for broadcast if they have few spans."""
    found = known.where(F.size("findings") > 0)
    spans = found.agg(F.sum(F.size("findings"))).first()[0] or 0
    return F.broadcast(found) if spans <= most_spans else found


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents' ``doc_id`` and ``findings``, after scanning what the ledger at path ``ledger`` lacks.

    A text's ledger row is written whole or not at all, so a run that was cut off is simply repeated. Repeated
    rows keep a row each; null texts are scanned as empty ones and find nothing.
    """
    spark, version = docs.sparkSession, rules_version(rules)

    def known() -> DataFrame:
        return read_ledger(spark, ledger).where(F.col("rules") == version).select("blob", "findings").dropDuplicates(["blob"])

    addressed = docs.select("doc_id", F.sha2(text_of(), 256).alias("blob"), text_of().alias("text"))
    unseen = _unseen_texts(addressed, known())
    scan_texts(unseen, rules).select("blob", F.lit(version).alias("rules"), "findings").write.mode("append").parquet(ledger)
    found = addressed.select("doc_id", "blob").join(_findings(known()), "blob", "left")
    return found.select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def span_text(findings: Column, rules: tuple[Rule, ...]) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["kind_no"]), f["start"].cast("string"), f["end"].cast("string"))), ",")
