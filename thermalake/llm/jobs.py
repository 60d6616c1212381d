"""The document operations over the tables of a folder: each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.llm import capture_index, decontamination, mixing, near_duplicates, periodic_runs, personal_data, quality_rules, secret_scan, sharding, token_alignment, token_counts, token_files, toxicity, warc
from thermalake.llm.words import text_of, word_count
from thermalake.session import checkpoint_dir

#: The id that ends each document in the token files.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def byte_bpe_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe_path() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, with its source's size and target."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", "text", word_count(text_of()).alias("size"))
    taken = mixing.assign_shards(sized, mixing.plan_mix(docs))
    return taken.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.size("mix.shards")).alias("taken"), "mix.shards")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary, and whether they exceed a context of 1,024."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), byte_bpe_path())


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document when 24 shards get near-equal bytes and copies stay together."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.crc32(text_of()).alias("text_crc32"))
    dealt = sharding.assign_shards(docs)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def judge_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, from a chain trained on the labelled ones, and whether it is kept."""
    return toxicity.judge_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).drop("text_key")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    leaks = decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.drop("text_key")


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; the run starts a ledger of its own in the checkpoint folder."""
    ledger = f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex[:12]}"
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"), ledger)
    rules = secret_scan.RULES
    base = F.filter("findings", lambda f: f["kind_no"] < len(secret_scan.BASE_RULES))
    kinds = F.col("findings.kind_no")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(secret_scan.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(base, rules), 256).alias("base_sha256"), secret_scan.span_text(F.col("findings"), rules).alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it lies."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.col("base.kind_no")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"), personal_data.span_text(every).alias("spans"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read the files back: each document's place and a checksum."""
    return written_tokens(_table(spark, data_dir, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """The place, length and checksum of every document, read from token files written to the checkpoint folder."""
    path = f"{checkpoint_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_token_files(docs, path, byte_bpe_path(), END_ID)
    stored = token_files.read_token_files(docs.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens under the byte-level BPE and the SentencePiece vocabulary align."""
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), byte_bpe_path(), piece_bpe_path())


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC archives and look each of them up again: what its record says."""
    pages = _table(spark, data_dir, "pages")
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex[:12]}"
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    capture_index.write_index(warc.write_archives(pages, f"{folder}/warc", now), f"{folder}/index")
    found = capture_index.find_captures(pages.select(warc.url_key(F.col("url")).alias("key")), f"{folder}/index")
    records = warc.read_records(found, f"{folder}/warc", payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of every document in digests, and the one that repeats most often."""
    found = periodic_runs.find_runs(docs)
    oftener = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(oftener(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
