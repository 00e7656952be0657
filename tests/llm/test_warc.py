import base64
import hashlib

import pytest

from crashscope.llm.queries import archive_round_trip
from crashscope.llm.warc import chunked, read_pages, read_records, unchunked, write_pages
from crashscope.session import fresh_dir

PAGES = [(1, "http://a.example/é b", "x" * 5000 + "é" * 3000), (2, "http://a.example/", "\r\n\r\nWARC/1.1\r\nWARC/1.1\r\n0\r\n\r\n"), (3, None, None),
         (4, "u", ""), (5, "v", "x" * 5000 + "é" * 3000), (None, "w", "only"), (6, "w", "only"), (7, "x", "\x00  \n")]


def test_chunks_come_back():
    for payload in (b"", b"a" * 10, "é€😀".encode() * 9, b"WARC/1.1\r\n" * 3):
        for size in (1, 4, 7, 100):
            assert unchunked(chunked(payload, size)) == payload
    with pytest.raises(ValueError):
        unchunked(b"3\r\nabcdef\r\n0\r\n\r\n")


@pytest.mark.parametrize("segment_bytes", [97, 1 << 16])
def test_pages_come_back(spark, segment_bytes):
    pages = spark.createDataFrame([(*page, "t") for page in PAGES], "page_id long, url string, html string, digest string")
    path = fresh_dir(spark, "archive")
    write_pages(pages, path, segment_bytes=segment_bytes)
    found = {r.page_id: r for r in read_pages(spark, path).collect()}
    assert len(found) == len(PAGES)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {"4": "3", "5": "1"}
    for page_id, url, html in PAGES:
        r = found[None if page_id is None else str(page_id)]
        assert r.url == url
        assert r.record_type == "revisit" or bytes(r.payload) == (html or "").encode()


def test_a_missing_segment_is_noticed(spark):
    path, cut = fresh_dir(spark, "archive"), fresh_dir(spark, "archive")
    write_pages(spark.createDataFrame([PAGES[0]], "page_id long, url string, html string"), path, segment_bytes=4000)
    text = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).where("value not like '%Segment-Number: 2%' and value != ''")
    text.selectExpr("concat('WARC/1.1\r\n', value) value").write.option("lineSep", "\r\n").text(cut)
    with pytest.raises(Exception, match="lacks a segment"):
        read_pages(spark, cut).collect()


def test_empty_table(spark):
    path = fresh_dir(spark, "archive")
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_pages(spark, path).collect() == []


def test_every_row_has_its_record(spark, tmp_path):
    # Made-up pages: repeated rows, ids with two payloads, missing and empty ids.
    pages = [("b", "u", "same"), ("a", "v", "same"), ("a", "v", "same"), ("c", "w", "same"), ("c", "w", "other"), ("b", "u", "other"),
             (None, "x", "same"), (None, "x", "same"), (None, None, None), ("", None, ""), ("d", "y", None), ("a:%", "z", "é" * 40000), ("é", "z", "é" * 40000)]
    spark.createDataFrame(pages, "page_id string, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")

    def expected(page_id, html):
        payload = (html or "").encode()
        first = min(i for i, _, other in pages if i is not None and (other or "") == (html or ""))
        revisit = page_id is not None and page_id > first
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, "revisit" if revisit else "response", first if revisit else None

    found = [tuple(r) for r in archive_round_trip(spark, str(tmp_path)).collect()]
    assert sorted(map(repr, found)) == sorted(repr(expected(i, html)) for i, _, html in pages)


def test_records_hold_the_fields_that_the_format_requires(spark):
    path = fresh_dir(spark, "archive")
    write_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, segment_bytes=4000)
    headers = [r.headers for r in read_records(spark, path).collect()]
    assert {h["warc-type"] for h in headers} == {"response", "revisit", "continuation"}
    assert all({"warc-record-id", "warc-date", "content-length"} <= set(h) for h in headers)
    assert len({h["warc-record-id"] for h in headers}) == len(headers)
