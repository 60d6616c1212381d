"""Archives and their index against plain reading of the files."""

import base64
import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from thermalake.llm.capture_index import find_captures, write_index
from thermalake.llm.warc import read_records, read_warc_record, url_key, warc_record, write_archives

DATE = "2024-07-01T00:00:00Z"
SITE = "https://user@www.Site.example.org:8080/a/b?c=d#e"


@pytest.fixture(scope="module")
def pages():
    texts = [None, "", "<p>one</p>", "<p>é\r\n\r\nWARC/1.1 🙂</p>", "<p>one</p>", "long " * 200_000]
    rows = [(10 + i, f"http://{'abc'[i % 3]}.example.net/{i % 4}", t) for i, t in enumerate(texts * 5)]
    return rows + [(3, SITE, "<p>one</p>"), (3, SITE, "<p>one</p>"), (50, None, "x"), (51, "no url\r\nat all", "x")]


def test_url_keys(spark):
    urls = [SITE, "http://a.b", "HTTP://A.b/\nx", "mailto:x@y", "", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()]
    assert got == ["org,example,site,www)/a/b?c=d#e", "b,a)", "b,a)/\nx", "mailto:x@y", "", ""]


def expected(rows, least=0):
    found = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or ""))
        refers_to = None if page_id == first or len(payload) < least else str(first)
        found.append((str(page_id), "response" if refers_to is None else "revisit", refers_to, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()))
    return sorted(found, key=str)


@pytest.mark.parametrize("least", [0, 10])
def test_every_page_comes_back_through_the_index(spark, pages, scratch_dir, least):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("file", F.lit(1)).repartition(4)
    captures = write_archives(table, f"{scratch_dir}/warc", DATE, least, file_bytes=3000)
    write_index(captures, f"{scratch_dir}/index", block_captures=3)
    found = find_captures(table.select(url_key(F.col("url")).alias("key")), f"{scratch_dir}/index")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, captures.collect()), key=str)
    records = read_records(found, f"{scratch_dir}/warc").collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records), key=str) == expected(pages, least)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in records)

    one = find_captures(spark.createDataFrame([("org,example,site,www)/a/b?c=d#e",), ("org,none)/",), (None,)], "key string"), f"{scratch_dir}/index")
    assert [r.page_id for r in one.collect()] == ["3", "3"]

    # Read from front to back, as other tools read them.
    names = glob.glob(f"{scratch_dir}/warc/*.warc.gz")
    whole = b"".join(gzip.open(n).read() for n in names)
    at, n = 0, 0
    while at < len(whole):
        head = whole[at : whole.index(b"\r\n\r\n", at)]
        assert head.startswith(b"WARC/1.1\r\n")
        at += len(head) + 8 + int(head.rpartition(b"Content-Length: ")[2])
        n += 1
    assert n == len(pages) and len(names) > 4


def test_damaged_payloads_are_noticed():
    record = warc_record("1", "http://a.b/", b"payload", DATE)
    assert read_warc_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        read_warc_record(record.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_index(write_archives(none, f"{scratch_dir}/warc", DATE), f"{scratch_dir}/index")
    assert find_captures(none.select(url_key(F.col("url")).alias("key")), f"{scratch_dir}/index").collect() == []
