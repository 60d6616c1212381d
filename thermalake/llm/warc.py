"""WARC records of web pages: writing archives, and reading single records from them by place.

Every record is a gzip member of its own, so one read of its range gives it whole. A page whose payload an earlier
page (by id) already has becomes a ``revisit`` record, which names that page and holds only the HTTP header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.llm.joins import small_side
from thermalake.llm.memory import tidy
from thermalake.llm.words import text_of
from thermalake.session import materialize

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def storage(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI (Hadoop writes local ones as ``file:/x``), and the path in it."""
    return FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def _name(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def warc_record(page_id: str | None, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One record, not compressed; a ``revisit`` when ``refers_to`` names the page that holds the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": refers_to and _name(refers_to),
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_warc_record(data: bytes) -> dict:
    """The fields of a record's page; fails when the payload doesn't have the digest that the record states."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    page_id, refers_to = (unquote(fields[k][10:-1]) or None if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of page {page_id}")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return {
        "page_id": page_id, "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": refers_to,
        "payload_bytes": size, "payload_digest": digest, "payload": payload if kind == "response" else None,
    }


def with_first_page(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The pages with ``refers_to``: the smallest page id with the same payload, null for that page itself.

    Payloads below ``least_bytes`` are never referred to.
    """
    payload = text_of("html")
    digest = F.unhex(F.sha1(payload))
    copies = pages.where(F.octet_length(payload) >= least_bytes).groupBy(digest.alias("_payload")).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = materialize(copies.where("_n > 1").drop("_n"), "repeated-payloads")
    found = pages.select("page_id", "url", "html", digest.alias("_payload")).join(small_side(repeated), "_payload", "left")
    return found.select("page_id", "url", "html", F.when(F.col("page_id") != F.col("_first"), F.col("_first")).alias("refers_to"))


CAPTURES = "key string, page_id string, url string, file string, offset long, length long"


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``) to new archives under ``folder``.

    Returns the captures: where each record lies, with its URL's key. Only these count; what a failed task left behind
    is in files that no capture names. ``folder`` is a path or URI that pyarrow can open on every executor. Null pages
    are empty payloads. Rows that share the smallest id of a payload are all responses, as are those without an id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(root, recursive=True)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                places = []
                for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    if out is None or at >= file_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.compress(warc_record(page_id, url, (html or "").encode(), date, refers_to), mtime=0)
                    out.write(member)
                    places.append((name, at, len(member)))
                    at += len(member)
                columns = [pa.array(x, kind) for x, kind in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["key"], batch["page_id"], batch["url"], *columns], ["key", "page_id", "url", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    given = with_first_page(pages, least_bytes)
    texts = given.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
    return materialize(texts.mapInArrow(tidy(write), CAPTURES), "captures")


def url_key(url: Column) -> Column:
    """A key that sorts pages by site: ``https://www.site.org/a`` gives ``org,site,www)/a``; null gives an empty key."""
    scheme = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?"
    host = F.lower(F.regexp_extract(url, scheme + r"([^/?#:]*)", 1))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    rest = F.regexp_replace(url, scheme + r"[^/?#]*", "")
    return F.coalesce(F.when(host != "", F.concat(reversed_host, F.lit(")"), rest)).otherwise(url), F.lit(""))


RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def read_records(captures: DataFrame, folder: str, payloads: bool = True, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The records of ``captures``, read in the order in which they lie; near ones share a read.

    Ranges less than ``gap`` bytes apart are read together, up to ``most`` bytes. Without ``payloads`` these are null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])
        opened, source = None, None
        try:
            for batch in batches:
                places = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
                first = 0
                while first < len(places):
                    name, start, length = places[first]
                    last, end = first + 1, start + length
                    while last < len(places) and places[last][0] == name and places[last][1] <= end + gap and places[last][1] + places[last][2] <= start + most:
                        end = max(end, places[last][1] + places[last][2])
                        last += 1
                    if name != opened:
                        if source is not None:
                            source.close()
                        opened, source = name, files.open_input_file(f"{root}/{name}")
                    data = memoryview(source.read_at(end - start, start))
                    rows = [read_warc_record(gzip.decompress(data[at - start : at - start + n])) for _, at, n in places[first:last]]
                    if not payloads:
                        rows = [row | {"payload": None} for row in rows]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    first = last
        finally:
            if source is not None:
                source.close()

    in_order = captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return in_order.mapInArrow(tidy(read), RECORDS)

