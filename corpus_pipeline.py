"""Turn raw documents into a tokenised training corpus.

``STAGES`` run in order, each on all that the one before it kept: toxic documents go, one document of each
near-duplicate group stays, documents that hold benchmark items go, sources are mixed to target weights, and the
mix is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.llm import decontamination, jobs, mixing, near_duplicates, toxicity
from thermalake.llm.joins import small_side
from thermalake.llm.words import text_of
from thermalake.session import materialize


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier chain trained on the labels does not find toxic."""
    judged = toxicity.judge_toxicity(docs, _table(spark, sf_dir, "labels"))
    toxic = materialize(judged.where(~F.col("kept")).select(F.col("text_key").alias("_toxic")).distinct(), "toxic-texts")
    return docs.join(small_side(toxic), F.xxhash64(text_of(docs["text"])) == F.col("_toxic"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (similarity of 0.8 or more): the first of the table."""
    return near_duplicates.without_near_duplicates(docs, least_percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, _table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw from the sources by weight; a document comes as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files; returns each document's place, length and checksum as read back."""
    return jobs.written_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
