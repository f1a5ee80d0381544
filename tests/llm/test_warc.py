"""WARC archives against the pages they were written from."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tillcast.llm import warc
from tillcast.session import work_folder

SCHEMA = "page_id long, url string, html string, original int"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def round_trip(spark, pages, **options):
    folder = work_folder(spark, "archives-test") + "/pages"
    warc.write_archives(warc.deduplicated(pages, **options), folder)
    return folder, warc.read_archives(spark, folder)


@pytest.fixture(scope="module")
def rows():
    # Made-up pages; a third of them are the same error page, and one looks like a record itself.
    common = [(i, f"http://a.example/{i}", "not found", 0) for i in range(100, 200)]
    return common + [
        (1, "http://a.example/1", "one\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 0), (2, None, "zwei ä€😀", 0),
        (3, "http://a.example/\r\nPage-ID: 9", "zwei ä€😀", 0), (4, "http://a.example/4", None, 0),
        (5, "http://a.example/5", "", 0), (6, "http://a.example/6", "long " * 400_000, 0), (7, "", "\x00\x1f\r\n", 0),
        *[(i, "http://b.example", f"page {i}", 0) for i in range(200, 400)]]


def test_round_trip_and_revisits(spark, rows):
    folder, records = round_trip(spark, spark.createDataFrame(rows, SCHEMA).repartition(5))
    originals = {}
    for page_id, _, html, _ in rows:
        originals[html or ""] = max(page_id, originals.get(html or "", 0))
    got = {r.page_id: r for r in warc.resolved(records).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        original, r = originals[html or ""], got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", original))
    texts = {r.page_id: bytes(r.payload) for r in records.where("payload is not null").collect()}
    assert texts == {i: html.encode() for html, i in originals.items()}
    assert got[3].url == "http://a.example/%0D%0APage-ID: 9" and got[2].url is None


def test_least_bytes_keeps_short_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0)], SCHEMA)
    found = warc.deduplicated(pages, least_bytes=3).collect()
    assert {r.page_id: r.original for r in found} == {1: None, 2: None, 3: 4, 4: None}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "u", "a", 0), (1, "u", "a", 0), (None, "u", "a", 0), (None, "u", "b", 0)], SCHEMA)
    got = warc.resolved(round_trip(spark, pages)[1]).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_digest) for r in got) == sorted(
        [(0, "response", 0, digest("b")), (0, "revisit", 1, digest("a")), (1, "response", 0, digest("a")),
         (1, "response", 0, digest("a"))])
    assert warc.resolved(round_trip(spark, pages.limit(0))[1]).count() == 0


def test_compressed_archives_and_lost_responses(spark, rows):
    folder, records = round_trip(spark, spark.createDataFrame(rows[-5:] + rows[:2], SCHEMA).coalesce(1))
    plain = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect())
    found = [(h, b) for h, b in warc.archive_records(plain)]
    # A compressed archive may have several members.
    members = gzip.compress(plain[:900]) + gzip.compress(plain[900:])
    assert len(found) == 7 and list(warc.archive_records(members)) == found
    alone = records.where(F.col("record_type") == "revisit")
    assert [(r.refers_to, r.payload_bytes) for r in warc.resolved(alone).collect()] == [(None, None)]
