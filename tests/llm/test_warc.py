"""Archives read back equal the pages, and damage costs only what it hits."""

import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import warc
from shoptrail.llm.files import located
from shoptrail.session import run_dir

SCHEMA = "page_id long, url string, html string"


def _pages():
    rnd = random.Random(4)
    long, odd = "<p>same</p>" * 200, "é\r\n\r\nWARC/1.1\r\nfake\x1f\x8b\x08 "
    texts = [long, long, "é" * 500, "é" * 500, "x" * 999, "x" * 999, "", None, odd, "y" * 3_000_000]
    rows = [(i * 7 % 101, f"http://a.example/{i} ü", text) for i, text in enumerate(texts)]
    rows += [(200 + i, None, "".join(rnd.choices("abc <>\n", k=rnd.randrange(5000)))) for i in range(60)]
    return rows


def _told(rows):
    """What each page's record must say."""
    last = {}
    for page, _, html in rows:
        last[html] = max(page, last.get(html, -1))
    found = []
    for page, _, html in rows:
        data = (html or "").encode()
        other = last[html] if len(data) >= 1000 and last[html] != page else None
        found.append((page, len(data), hashlib.sha1(data).hexdigest(),
                      "response" if other is None else "revisit", other))
    return sorted(found)


def _rows(records):
    return sorted((int(r.page_id), r.payload_bytes, r.payload_digest, r.record_type,
                   int(r.refers_to) if r.refers_to else None) for r in records if not r.problem)


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_and_salvage(spark, compress):
    rows = _pages()
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clashing name"))
    files = warc.write_warc(pages.repartition(2), run_dir(spark, "warc-test"), compress,
                            file_bytes=25_000)
    records = warc.read_warc(files).collect()
    assert _rows(records) == _told(rows) and not [r for r in records if r.problem]
    html = {page: (text or "").encode() for page, _, text in rows}
    assert all(r.payload == html[int(r.page_id)] for r in records if r.record_type == "response")
    assert files.count() > 2 and files.agg(F.sum("records")).first()[0] == len(rows)

    # Made-up damage: one byte of a record, junk before a file, and a cut end.
    path = max((r.file for r in records), key=lambda f: sum(r.file == f for r in records))
    there = sorted((r for r in records if r.file == path), key=lambda r: r.offset)
    assert len(there) > 5
    hit = next(r for r in there[1:-1] if len(r.payload) > 99)
    with open(located(path)[1], "rb") as source:
        data = bytearray(source.read())
    data[hit.offset + hit.length - 20] ^= 0x7F
    junk = b"WARC/1.1\r\nno record \x1f\x8b\x08 at all\n"
    with open(located(path)[1], "wb") as damaged:
        damaged.write(junk + data[:-5])
    found = warc.read_warc(files.where(F.col("file") == path)).collect()
    lost = {hit.page_id, there[-1].page_id}
    assert {r.page_id for r in found if not r.problem} == {r.page_id for r in there} - lost
    gaps = sorted((r.offset, r.length) for r in found if r.problem)
    shift = len(junk)
    assert gaps == [(0, shift), (hit.offset + shift, hit.length),
                    (there[-1].offset + shift, there[-1].length - 5)]


def test_archives_of_other_tools(spark):
    # An invented record without digests, twice in one gzip member, then a plain one.
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
              b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    folder = run_dir(spark, "warc-test")
    os.makedirs(located(folder)[1])
    path = f"{folder}/other.warc.gz"
    with open(located(path)[1], "wb") as out:
        out.write(gzip.compress(record * 2) + record)
    found = warc.read_warc(spark.createDataFrame([(path,)], "file string")).collect()
    assert [(r.record_type, r.page_id, r.payload, r.problem) for r in found] == [
        ("resource", None, b"hello", None)] * 3


def test_odd_pages(spark):
    assert warc.read_warc(warc.write_warc(spark.createDataFrame([], SCHEMA),
                                          run_dir(spark, "warc-test"))).count() == 0
    text = "z" * 2000
    rows = [(None, None, text), (None, None, None), (5, "u", text), (5, "u", text), (4, "u", text),
            (4, "u", text), (5, "v", "other")]
    records = warc.read_warc(warc.write_warc(spark.createDataFrame(rows, SCHEMA),
                                             run_dir(spark, "warc-test"))).collect()
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "") for r in records) == [
        ("", "response", ""), ("", "response", ""), ("4", "revisit", "5"), ("4", "revisit", "5"),
        ("5", "response", ""), ("5", "response", ""), ("5", "response", "")]
