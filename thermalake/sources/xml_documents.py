"""XML nutrition documents held one per row in a text column.

Spark's XML reader gathers repeated elements into arrays and so loses the order in which a record's children
come, which decides what value a column keeps. Here each task reads its documents with a streaming parser and
gives every ``food`` element as a row with its direct children in order; what columns those children make is
left to Spark expressions (``thermalake.operators.foods``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, XMLPullParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TAG = "food"

RECORD_SCHEMA = (
    "doc_id long, record_no int, depth int, "
    "children array<struct<tag:string, text:string, attributes:map<string,string>, parts:array<struct<tag:string, text:string>>>>"
)
DAILY_VALUES_TAG = "daily-values"
DAILY_VALUES = "map<string,struct<text:string,units:string>>"

_PART = pa.struct({"tag": pa.string(), "text": pa.string()})
_CHILD = pa.struct({"tag": pa.string(), "text": pa.string(), "attributes": pa.map_(pa.string(), pa.string()), "parts": pa.list_(_PART)})
_RECORD = pa.schema({"doc_id": pa.int64(), "record_no": pa.int32(), "depth": pa.int32(), "children": pa.list_(_CHILD)})
_DAILY_VALUES = pa.map_(pa.string(), pa.struct({"text": pa.string(), "units": pa.string()}))


def _named_text(el: Element) -> dict:
    """An element's tag and the text before its first child, without surrounding white space."""
    return {"tag": el.tag, "text": (el.text or "").strip()}


def food_records_of(body: str, with_daily_values: bool = False) -> list[dict]:
    """The records below the root in document order, each with its ``depth`` and its ``children``.

    ``with_daily_values`` adds the document's ``daily_values`` to each: text and units by tag, the last of a tag.
    """
    parser = XMLPullParser(("start", "end"))
    parser.feed(body)
    parser.close()
    records, depth, root = [], -1, None
    for event, el in parser.read_events():
        root = el if root is None else root
        depth += 1 if event == "start" else -1
        if event == "start" and depth > 0 and el.tag == RECORD_TAG:
            children = [_named_text(c) | {"attributes": list(c.attrib.items()), "parts": [_named_text(p) for p in c]} for c in el]
            records.append({"record_no": len(records) + 1, "depth": depth, "children": children})
    if with_daily_values:
        daily = {v.tag: {"text": (v.text or "").strip(), "units": v.get("units", "")} for v in root.iterfind(f"{DAILY_VALUES_TAG}/*")}
        records = [record | {"daily_values": list(daily.items())} for record in records]
    return records


def food_records(docs: DataFrame, with_daily_values: bool = False) -> DataFrame:
    """One row per food record: ``doc_id, record_no, depth, children``, and ``daily_values`` of its document if asked for.

    Each document leaves the parser before the next one enters it. A body that is null or not well-formed XML
    fails the job.
    """
    layout = _RECORD.append(pa.field("daily_values", _DAILY_VALUES)) if with_daily_values else _RECORD

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, body in zip(batch["doc_id"], batch["body"]):
                rows = [{"doc_id": doc_id.as_py()} | record for record in food_records_of(body.as_py(), with_daily_values)]
                yield pa.RecordBatch.from_pylist(rows, schema=layout)

    columns = f"{RECORD_SCHEMA}, daily_values {DAILY_VALUES}" if with_daily_values else RECORD_SCHEMA
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "body").mapInArrow(read, columns)
