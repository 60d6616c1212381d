"""Groups of documents whose five-word shingle sets are nearly equal, by circulant MinHash.

Documents with equal sets form a class at once. For classes, two permutations give the whole signature: the
first scrambles the shingles, the second is shifted circularly by one place for each coordinate. Coordinates
are banded; classes that share a band fall into one bucket. Each distinct bucket is then examined on full
sets: shared shingles of all its members come from one matrix product, and only the links that hold its groups
together leave the task. A large bucket is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.components import connected_components
from thermalake.llm.joins import small_side
from thermalake.llm.memory import tidy
from thermalake.llm.shingles import overlaps, shingle_sets
from thermalake.llm.spans import mix
from thermalake.llm.words import text_of
from thermalake.session import materialize

#: At a similarity of 0.85 a link shares none of 20 bands of 4 coordinates once in 2.5 million times, at 0.8 once in 38,000.
BANDS, ROWS = 20, 4
BAND_COLUMNS = [f"band_{b}" for b in range(BANDS)]


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit values."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Band hashes (one row for each band) of the non-empty sets that lie in ``hashes`` one after another."""
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    places = (mix(hashes.copy()) >> np.uint64(32)).astype(np.uint32)
    bands = np.zeros((BANDS, len(firsts)), np.uint64)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat(_second_permutation(places - np.uint32(k)), firsts) if len(firsts) else np.zeros(0, np.uint32)
        bands[k // ROWS] = mix(bands[k // ROWS] + least + np.uint64(k))
    return bands.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, sizes in shingle_sets(batch["text"]):
            part = batch.slice(first, last - first)
            full = sizes > 0
            firsts = (np.cumsum(sizes) - sizes)[full]
            columns = np.zeros((BANDS + 2, last - first), np.int64)
            if len(firsts):
                columns[0, full] = np.add.reduceat(mix(hashes + np.uint64(1)), firsts).view(np.int64)
                columns[1, full] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(2)), firsts).view(np.int64)
                columns[2:, full] = band_hashes(hashes, sizes)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(sizes, pa.int64()), *map(pa.array, columns)],
                ["doc_id", "text_key", "n_shingles", "set_1", "set_2", *BAND_COLUMNS],
            )


def _links(least_percent: int):
    def find(members: pa.Table) -> pa.Table:
        """Links between the members' similar sets: from each to the first of its group."""
        members = members.combine_chunks()
        shared, sizes = overlaps(members["text"].chunk(0))
        alike = 100 * shared >= least_percent * (sizes[:, None] + sizes[None, :] - shared)
        leader = np.full(len(sizes), -1)
        for i in range(len(sizes)):
            front = np.array([i]) if leader[i] < 0 else np.zeros(0, np.int64)
            while len(front):
                leader[front] = i
                front = np.flatnonzero(alike[front].any(axis=0) & (leader < 0))
        nodes = members["node"].to_numpy()
        far = np.flatnonzero(leader != np.arange(len(sizes)))
        return pa.table({"a": nodes[far], "b": nodes[leader[far]]})

    return find


def _in_blocks(members: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """Give each member of a bucket a ``task`` for every pair of blocks that it has to meet in."""
    n = F.greatest(F.ceil(F.col("n") / block_sets), F.ceil(F.col("total") / block_shingles)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: (other != F.col("own")) | (F.col("n_blocks") == 1)),
        lambda other: F.least(other, F.col("own")) * F.col("n_blocks").cast("long") + F.greatest(other, F.col("own")),
    )
    return members.withColumn("n_blocks", n).withColumn("own", own).withColumn("task", F.explode(pairs))


def near_duplicates(
    docs: DataFrame, least_percent: int = 85, block_sets: int = 1024, block_shingles: int = 1_000_000, broadcast_keys: int = 4_000_000
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when 100 * shared >= ``least_percent`` * all shingles of both; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and ``kept`` marks the document with that id. Texts without words
    are linked with nothing. Null ids never name a component: such a document has its group's smallest id, or
    null if there is none, and isn't kept. Repeated rows keep a row each. Up to ``broadcast_keys`` candidate
    texts are picked by a broadcast of their 8-byte keys; more are picked by a shuffle.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    given = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"), "text")
    schema = f"doc_id {id_type}, text_key long, n_shingles long, set_1 long, set_2 long, " + ", ".join(f"{b} long" for b in BAND_COLUMNS)
    sketches = materialize(given.mapInArrow(tidy(_sketch), schema), "sketches")
    same = ["set_1", "set_2", "n_shingles"]
    nodes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), *[F.min(b).alias(b) for b in BAND_COLUMNS])
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", "text_key", "n_shingles", F.explode(F.array(*BAND_COLUMNS)).alias("bucket"))
    alone = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"who_{i}") for i in range(2)]
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"), *alone).where("n > 1")
    buckets = buckets.groupBy("who_0", "who_1", "n", "total").agg(F.min("bucket").alias("bucket")).select("bucket", "n", "total")
    work = _in_blocks(members.join(buckets, "bucket"), block_sets, block_shingles).select("bucket", "task", "node", "text_key")
    work = materialize(work, "buckets")
    wanted = small_side(materialize(work.select("text_key").distinct(), "wanted-texts"), broadcast_keys)
    texts = docs.select(F.xxhash64(text_of()).alias("text_key"), text_of().alias("text")).join(wanted, "text_key", "left_semi").distinct()
    links = work.join(texts, "text_key").select("bucket", "task", "node", "text").groupBy("bucket", "task").applyInArrow(_links(least_percent), "a long, b long")
    groups = connected_components(materialize(links.distinct(), "links"))

    named = nodes.select("node", *same, "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(*same, "component_id")
    joined = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near duplicates, with its own columns.

    Rows are numbered first, so that one stays even where ids repeat or are null. Texts without words are in no
    group and all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*columns).alias("_doc")), "numbered-documents")
    judged = near_duplicates(rows.select(F.col("_row").alias("doc_id"), F.col("_doc.text").alias("text")), **options)
    gone = materialize(judged.where(~F.col("kept") & (F.col("n_shingles") > 0)).select(F.col("doc_id").alias("_row")), "near-copies")
    return rows.join(small_side(gone), "_row", "left_anti").select("_doc.*")
