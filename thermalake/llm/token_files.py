"""Token ids of documents in compressed files that give quick access to single documents.

Every document's ids are serialised and compressed on their own with one zstandard dictionary, trained on a
bounded sample of serialised documents. A dataset is a folder of three tables:

* ``dictionary`` -- one row: ``hash`` (SHA-256) and ``bytes`` of the dictionary
* ``segments``   -- runs of documents in ascending ``doc_id`` order (null first): the frames end to end in
  ``frames``, their ``offsets``, and each document's ``doc_ids``, ``starts`` and ``n_tokens``
* ``parts``      -- for each part of the segments, the ids that lie before it

To read one document, Parquet's statistics lead to the segment whose ``first_id`` and ``last_id`` enclose it; its
offset there gives one frame to decompress.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from thermalake.llm.memory import give_back_memory, small_batches, tidy
from thermalake.llm.piece_encoder import encoder
from thermalake.llm.words import text_of
from thermalake.session import materialize

#: Ids are stored as little-endian unsigned 32-bit integers, laid out byte plane by byte plane.
ID = np.dtype("<u4")


def pack_ids(ids: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones and so on; the upper planes compress to almost nothing."""
    return np.ascontiguousarray(ids.astype(ID).view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack_ids(data: bytes) -> bytes:
    """The ids as little-endian unsigned 32-bit integers."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).tobytes()


def train_dictionary(serialised: list[bytes], size: int) -> bytes:
    """A dictionary from serialised documents; their raw bytes when they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, serialised).as_bytes()
    except zstandard.ZstdError:
        return b"".join(serialised)[-size:].rjust(64, b"\0")


def _documents(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each run of documents with the ids of every one, ``end_id`` at the end."""
    pieces, end = encoder(tokenizer), np.array([end_id], np.uint32)
    for batch in batches:
        for run in pieces.encode(batch["text"], with_ids=True):
            ids = np.split(run.ids, np.cumsum(run.counts)[:-1])
            yield batch.slice(run.first, run.last - run.first), [np.concatenate([x, end]) for x in ids]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    sample_docs: int = 2000,
    sample_chars: int = 4000,
    dictionary_bytes: int = 65_536,
    segment_bytes: int = 1 << 18,
) -> None:
    """Write the dataset of ``docs`` to ``path``, which must not exist.

    ``tokenizer`` is a tokenizers JSON file that every executor can read. The dictionary alone is fitted on a
    sample: ``sample_chars`` characters from anywhere in about ``sample_docs`` documents, both taken by a hash. Null
    texts are empty and consist of the end id; repeated rows are stored each.
    """
    spark = docs.sparkSession

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialised = [pack_ids(x) for _, ids in _documents(batches, tokenizer, end_id) for x in ids]
        data = train_dictionary(serialised, dictionary_bytes)
        yield pa.RecordBatch.from_pydict({"hash": [hashlib.sha256(data).hexdigest()], "bytes": [data]})

    one_in = max(1, docs.count() // sample_docs)
    picked = docs.where(F.pmod(F.xxhash64("doc_id", text_of()), F.lit(one_in)) == 0).limit(2 * sample_docs)
    places = F.greatest(F.char_length(text_of()) - sample_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", text_of(), F.lit("start")), places) + 1
    sample = picked.select(F.substring(text_of(), start.cast("int"), F.lit(sample_chars)).alias("text"))
    sample.coalesce(1).mapInArrow(tidy(train), "hash string, bytes binary").write.parquet(f"{path}/dictionary")
    trained = _dictionary(spark, path)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained.bytes), write_dict_id=False)
        for part, ids in _documents(batches, tokenizer, end_id):
            counts = pa.array([len(x) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], counts, pa.array([packer.compress(pack_ids(x)) for x in ids], pa.binary())], ["doc_id", "n_tokens", "frame"])

    id_kind = docs.schema["doc_id"].dataType
    id_type, id_arrow = id_kind.simpleString(), to_arrow_type(id_kind)
    compressed = docs.select("doc_id", "text").mapInArrow(tidy(compress), f"doc_id {id_type}, n_tokens long, frame binary")
    with small_batches(spark):
        frames = materialize(compressed, "token-frames")
    in_order = frames.withColumn("tie", F.xxhash64("frame")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    lists = {"doc_ids": pa.list_(id_arrow), "starts": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64())}
    layout = pa.schema({"part": pa.int32(), "first_id": id_arrow, "last_id": id_arrow, "dictionary": pa.string(), **lists, "frames": pa.binary()})

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join documents in their order to segments; ``starts`` count from the part's begin."""
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            starts = before - sum(counts) + np.cumsum(counts) - counts
            row = {"part": part, "first_id": ids[0], "last_id": ids[-1], "dictionary": trained.hash, "doc_ids": ids, "starts": starts.tolist()}
            return pa.RecordBatch.from_pylist([row | {"n_tokens": counts, "offsets": offsets.tolist(), "frames": b"".join(frames)}], schema=layout)

        for batch in batches:
            for doc_id, n, frame in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                ids.append(doc_id)
                counts.append(n)
                frames.append(frame)
                before += n
                size += len(frame)
                if size >= segment_bytes:
                    yield flush()
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield flush()

    columns = f"part int, first_id {id_type}, last_id {id_type}, dictionary string, doc_ids array<{id_type}>, starts array<long>, n_tokens array<long>, offsets array<long>, frames binary"
    in_order.mapInArrow(tidy(segment), columns).write.parquet(f"{path}/segments")

    # One row for each part: as many as the write had tasks.
    totals = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    rows, before = [], 0
    for r in totals.orderBy("part").collect():
        rows.append((r["part"], before))
        before += r["n"]
    spark.createDataFrame(rows, "part int, before long").coalesce(1).write.parquet(f"{path}/parts")


def _dictionary(spark: SparkSession, path: str):
    # Without documents nothing is trained, and nothing will be decompressed.
    return spark.read.schema("hash string, bytes binary").parquet(f"{path}/dictionary").first() or Row(hash="", bytes=bytes(64))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    With ``doc_ids`` only those documents are read, from the segments that can hold them.
    """
    trained = _dictionary(spark, path)
    segments = spark.read.parquet(f"{path}/segments")
    if doc_ids is not None:
        enclosed = F.lit(False)
        for i in doc_ids:
            enclosed |= (F.col("first_id") <= i) & (F.col("last_id") >= i)
        segments = segments.where(enclosed)
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # reading needs no tokenizer, which takes most of a worker's memory
        give_back_memory()
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained.bytes))
        for batch in batches:
            for row in range(len(batch)):
                r = {c: batch[c][row].as_py() for c in batch.schema.names}
                if r["dictionary"] != trained.hash:
                    raise ValueError(f"segment written with dictionary {r['dictionary']}, found {trained.hash}")
                at = [i for i, d in enumerate(r["doc_ids"]) if wanted is None or d in wanted]
                frames, offsets = memoryview(r["frames"]), r["offsets"]
                ids = [unpack_ids(unpacker.decompress(frames[offsets[i] : offsets[i + 1]])) for i in at]
                columns = {"doc_id": [r["doc_ids"][i] for i in at], "start": [r["before"] + r["starts"][i] for i in at], "n_tokens": [r["n_tokens"][i] for i in at]}
                yield pa.RecordBatch.from_pydict(columns | {"ids": pa.array(ids, pa.binary())}, schema=schema)

    id_kind = segments.schema["first_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_kind)), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    placed = segments.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    columns = ["before", "dictionary", "doc_ids", "starts", "n_tokens", "offsets", "frames"]
    return placed.select(*columns).mapInArrow(tidy(unpack), f"doc_id {id_kind.simpleString()}, start long, n_tokens long, ids binary")
