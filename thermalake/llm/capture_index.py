"""An index of archived pages by URL, in two levels.

The captures are sorted by the key of their URL (reversed host first, so that a site's pages lie together) and written
as files of compressed blocks. Each index file ends with a sparse directory: the first key of every block and where
it lies. A search finds the files by their bounds and the blocks by the directory, both by binary search, and then
reads and unpacks only those blocks.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.memory import tidy
from thermalake.llm.warc import CAPTURES, storage

ENTRY = ["key", "page_id", "url", "file", "offset", "length"]
TRAILER = 8  # bytes at the end of an index file: the length of its packed directory


def write_index(captures: DataFrame, folder: str, block_captures: int = 2000) -> None:
    """Index ``captures`` under ``folder``, a new path or URI that pyarrow can open on every executor."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(f"{folder}/blocks")
        files.create_dir(root, recursive=True)
        name, waiting, directory, at = f"{uuid.uuid4().hex}.idx", [], [], 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush() -> None:
                nonlocal at
                block = zlib.compress("\n".join(map(json.dumps, waiting)).encode())
                out.write(block)
                directory.append((waiting[0][0], at, len(block)))
                at += len(block)

            last = None
            for batch in batches:
                for entry in zip(*(batch[c].to_pylist() for c in ENTRY)):
                    waiting.append(entry)
                    last = entry[0]
                    if len(waiting) == block_captures:
                        flush()
                        waiting.clear()
            if waiting:
                flush()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(TRAILER, "little"))
        if directory:
            yield pa.RecordBatch.from_pydict({"name": [name], "first_key": [directory[0][0]], "last_key": [last]})

    in_order = captures.select(*ENTRY).repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    in_order.mapInArrow(write, "name string, first_key string, last_key string").write.parquet(f"{folder}/files")


class IndexFile:
    """One index file, opened with its directory."""

    def __init__(self, folder: str, name: str):
        files, root = storage(f"{folder}/blocks")
        self.source = files.open_input_file(f"{root}/{name}")
        end = self.source.size() - TRAILER
        size = int.from_bytes(self.source.read_at(TRAILER, end), "little")
        self.directory = json.loads(zlib.decompress(self.source.read_at(size, end - size)))
        self.first_keys = [d[0] for d in self.directory]
        self.block, self.entries, self.keys = -1, [], []

    def captures(self, key: str) -> Iterator[list]:
        """The entries of ``key``, from the block where it can start onwards."""
        for i in range(max(bisect_left(self.first_keys, key) - 1, 0), bisect_right(self.first_keys, key)):
            if i != self.block:
                _, at, length = self.directory[i]
                self.entries = [json.loads(line) for line in zlib.decompress(self.source.read_at(length, at)).split(b"\n")]
                self.block, self.keys = i, [e[0] for e in self.entries]
            yield from self.entries[bisect_left(self.keys, key) : bisect_right(self.keys, key)]


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """All captures of the URL keys in column ``key`` (see ``warc.url_key``), each once; unknown keys give none.

    The driver sees one row for each index file. Keys are looked up in their order, so neighbours share a block; a key
    with captures in many files is looked up in each of them by a task of its own.
    """
    index = keys.sparkSession.read.schema("name string, first_key string, last_key string").parquet(f"{folder}/files")
    files = sorted((r.first_key, r.last_key, r.name) for r in index.collect())
    first_keys, last_keys = [f[0] for f in files], [f[1] for f in files]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, key) for key in batch["key"].to_pylist() for i in range(bisect_left(last_keys, key), bisect_right(first_keys, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.string())], ["number", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, opened = -1, None
        for batch in batches:
            found = []
            for i, key in zip(batch["number"].to_pylist(), batch["key"].to_pylist()):
                if i != number:
                    number, opened = i, IndexFile(folder, files[i][2])
                found += opened.captures(key)
                if len(found) >= 10_000:
                    yield _entries(found)
                    found = []
            yield _entries(found)

    placed = keys.where(F.col("key").isNotNull()).select("key").distinct().mapInArrow(place, "number int, key string")
    return placed.repartitionByRange("number", "key").sortWithinPartitions("number", "key").mapInArrow(tidy(search), CAPTURES)


def _entries(found: list[list]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "length": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], kinds.get(c, pa.string())) for i, c in enumerate(ENTRY)], ENTRY)
