"""One XML document that is too large for the memory of a task.

Spark reads the file in parts, cut at every ``<``, and tasks gather them to chunks. What a chunk means depends on what
lies before it: which elements are open, and whether it begins inside a comment. So each chunk is first outlined for
every way in which it can begin. The outlines, put in a row, tell how each chunk does begin. Then all chunks are
searched for records at once, and a record that goes on in the next chunk is put together again.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalake.session import materialize
from thermalake.sources.xml_documents import RECORD_TAG, food_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What hides markup characters, and how each ends.
HIDING = {"!--": "-->", "![CDATA[": "]]>", "?": "?>"}
_START_TAG = re.compile(r"""([^\s/>"'=]+)(?:[^"'>]|"[^"]*"|'[^']*')*?(/?)>""")

_ELEMENTS = "array<struct<tag:string,record:long>>"
_OUTLINE = f"struct<until:string,closed:array<string>,opened:{_ELEMENTS},ends_until:string,records:long,first:string,broken:boolean>"
_CHUNK = f"part long, number long, text string, outlines array<{_OUTLINE}>"
_FOUND = "part long, number long, record long, depth int, whole boolean, text string"


class Reader:
    """Follows the nesting of elements through a text that it gets in pieces, each from one ``<`` to the next.

    ``opened`` holds the open elements' tags, each with the number of records begun up to it; ``closed`` those that
    ended but did not begin here; ``until`` what ends the comment (or other hiding part) that the reader is in;
    ``first`` the first tag that began an element.
    """

    def __init__(self, opened: Iterable[tuple[str, int]] = (), until: str = "", records: int = 0):
        self.opened, self.closed, self.until, self.records = list(opened), [], until, records
        self.first, self.broken = None, False

    def read(self, piece: str) -> None:
        if self.until:
            if self.until in piece:
                self.until = ""
        elif piece.startswith("/"):
            tag = piece[1 : piece.find(">")].rstrip()
            if not self.opened:
                self.closed.append(tag)
            elif self.opened.pop()[0] != tag:
                self.broken = True
        elif piece.startswith(("!", "?")):
            self.until = next((end for begin, end in HIDING.items() if piece.startswith(begin) and end not in piece[len(begin) :]), "")
        elif tag := _START_TAG.match(piece):
            self.first = self.first or tag[1]
            self.records += tag[1] == RECORD_TAG
            if not tag[2]:
                self.opened.append((tag[1], self.records))
        else:
            self.broken = True

    def outline(self, began_until: str) -> dict:
        opened = [{"tag": tag, "record": record} for tag, record in self.opened]
        return {"until": began_until, "closed": self.closed, "opened": opened, "ends_until": self.until, "records": self.records, "first": self.first, "broken": self.broken}


def _chunks(size: int):
    """Outlined chunks of about ``size`` characters from the rows of a file, which come in order within a part."""
    layout = pa.schema(
        [("part", pa.int64()), ("number", pa.int64()), ("text", pa.string())]
        + [("outlines", pa.list_(pa.struct([("until", pa.string()), ("closed", pa.list_(pa.string())), ("opened", pa.list_(pa.struct([("tag", pa.string()), ("record", pa.int64())]))), ("ends_until", pa.string()), ("records", pa.int64()), ("first", pa.string()), ("broken", pa.bool_())])))]
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, pieces, length, readers = None, 0, [], 0, {}

        def chunk() -> pa.RecordBatch:
            outlines = [reader.outline(until) for until, reader in readers.items()]
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "text": "".join(pieces), "outlines": outlines}], schema=layout)

        for batch in batches:
            for of, piece in zip(batch["part"].to_pylist(), batch["value"].to_pylist()):
                if pieces and (of != part or length >= size):
                    yield chunk()
                    number, pieces, length = number + 1, [], 0
                if of != part:
                    part, number = of, 0
                if not pieces:
                    readers = {until: Reader(until=until) for until in ("", *HIDING.values())}
                    if part == 0 and number == 0:  # what precedes the first "<"
                        pieces.append(piece)
                        continue
                for reader in readers.values():
                    reader.read(piece)
                pieces.append("<" + piece)
                length += len(piece) + 1
        if pieces:
            yield chunk()

    return gather


def _beginnings(outlines: DataFrame, path: str) -> list[tuple]:
    """How each chunk begins: ``part, number``, open elements, what ends a comment, records before it, and the root."""
    found, opened, until, records, root = [], [], "", 0, None
    for row in outlines.orderBy("part", "number").toLocalIterator():
        here = next(o for o in row.outlines if o.until == until)
        if root is None and here.first == RECORD_TAG:
            records = -1  # the root is no record
        found.append((row.part, row.number, list(opened), until, records, root))
        root = root or here.first
        left = len(opened) - len(here.closed)
        if here.broken or left < 0 or [tag for tag, _ in reversed(opened[left:])] != here.closed:
            raise ValueError(f"{path} is not well-formed XML: elements don't match")
        opened = opened[:left] + [(tag, records + record) for tag, record in here.opened]
        until, records = here.ends_until, records + here.records
    if opened or until or not found:
        raise ValueError(f"{path} is not well-formed XML: it ends too early")
    return found


def _outermost(opened: list[tuple[str, int]]) -> int | None:
    """The depth of the outermost open record; the root is none."""
    return next((i for i, (tag, _) in enumerate(opened) if i and tag == RECORD_TAG), None)


def _records_in(chunk: dict) -> Iterator[dict]:
    """The outermost records of a chunk as text: neighbours of one depth together, cut ones on their own.

    The rest goes through a parser, which fails on anything that is not well-formed.
    """
    reader = Reader([(e["tag"], e["record"]) for e in chunk["opened"]], chunk["until"], chunk["records"])
    head, *pieces = chunk["text"].split("<")
    depth = _outermost(reader.opened)
    record, cut, inside, together = (None, False, [], None) if depth is None else (reader.opened[depth][1], True, [], None)

    around = [tag for tag, _ in reader.opened[:depth]]
    begin = "" if chunk["part"] == 0 and chunk["number"] == 0 else " "
    outside = ["<root/>" if chunk["root"] and not around else begin + "".join(f"<{tag}>" for tag in around), head]
    if depth is None and reader.until:
        outside.append({"-->": "<!-- ", "]]>": "<![CDATA[ ", "?>": "<?x "}[reader.until])

    for piece in pieces:
        before, below_root = reader.records, bool(reader.opened)
        reader.read(piece)
        if depth is None and not (below_root and reader.records > before):
            outside.append("<" + piece)
            continue
        if depth is None:  # a record begins
            depth, record, inside = _outermost(reader.opened), reader.records, []
        inside.append("<" + piece)
        if depth is None or len(reader.opened) <= depth:  # it ends
            at = len(reader.opened)
            if cut:
                yield {"record": record, "depth": at, "whole": False, "text": "".join(inside)}
            elif together and together["depth"] == at:
                together["text"] += inside
            else:
                if together:
                    yield together | {"text": "".join(together["text"])}
                together = {"record": record, "depth": at, "whole": True, "text": inside}
            depth, cut, inside = None, False, []
    if together:
        yield together | {"text": "".join(together["text"])}
    if depth is not None:
        yield {"record": record, "depth": depth, "whole": False, "text": "".join(inside)}

    parser = expat.ParserCreate()
    parser.Parse("".join(outside), False)
    end = (reader.until if depth is None else "") + "".join(f"</{tag}>" for tag, _ in reversed(reader.opened[:depth]))
    parser.Parse(end if chunk["root"] or reader.first else end + "<root/>", True)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    layout = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("record", pa.int64()), ("depth", pa.int32()), ("whole", pa.bool_()), ("text", pa.string())])
    for batch in batches:
        for i in range(len(batch)):
            chunk = batch.slice(i, 1).to_pylist()[0]
            rows = [{"part": chunk["part"], "number": chunk["number"]} | found for found in _records_in(chunk)]
            yield pa.RecordBatch.from_pylist(rows, schema=layout)


def export_records(spark: SparkSession, path: str, chunk_chars: int = 1 << 21) -> DataFrame:
    """``record_no, depth, children`` of every food record below the root of the one XML file (UTF-8) at ``path``.

    A task holds a few chunks, or one record with all records inside it. The driver sees one outline for each chunk.
    A file that is not well-formed fails the run. Entities and namespaces that the file declares itself are not known
    inside records.
    """
    text = spark.read.text(path, lineSep="<").select(F.col("_metadata.file_block_start").alias("part"), "value")
    chunks = materialize(text.mapInArrow(_chunks(chunk_chars), _CHUNK), "xml-chunks")
    begins = spark.createDataFrame(_beginnings(chunks.drop("text"), path), f"part long, number long, opened {_ELEMENTS}, until string, records long, root string")
    found = materialize(chunks.drop("outlines").join(begins, ["part", "number"]).mapInArrow(_find, _FOUND), "xml-records")

    pieces = F.sort_array(F.collect_list(F.struct("part", "number", "text")))
    mended = found.where("NOT whole").groupBy("record", "depth").agg(F.array_join(pieces["text"], "").alias("text"))
    texts = found.where("whole").select("record", "depth", "text").unionByName(mended)
    # Each text becomes a document in which its records lie as deep as in the file.
    level = lambda tag: F.repeat(F.lit(tag), F.col("depth"))
    documents = texts.select(F.col("record").alias("doc_id"), F.concat(level("<level>"), "text", level("</level>")).alias("body"))
    return food_records(documents).select((F.col("doc_id") + F.col("record_no") - 1).alias("record_no"), "depth", "children")
