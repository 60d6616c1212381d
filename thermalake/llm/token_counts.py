"""Count the tokens of documents without keeping their ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.piece_encoder import encoder
from thermalake.llm.words import text_of


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every document.

    Pieces are counted once for each distinct pre-token, joined to the pre-tokens of every text and summed.
    The join is local to a task, whose Python worker remembers the pre-tokens it has met, so neither texts nor
    pre-tokens are shuffled. ``tokenizer`` is the path of a tokenizers JSON file that every executor can read.
    Null and empty texts have 0 tokens; repeated rows keep a row each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer)
        for batch in batches:
            for run in pieces.encode(batch["text"], with_ids=False):
                part = batch.slice(run.first, run.last - run.first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], pa.array(run.counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    given = docs.select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = given.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
