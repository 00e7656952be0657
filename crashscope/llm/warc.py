"""Web archives in WARC format: writing pages, and reading records back whole."""

import base64
import hashlib
import uuid
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.llm.common import utf8
from crashscope.operators import kept

VERSION = b"WARC/1.1\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
URL_CHARACTERS = ":/?#[]@!$&'()*+,;=%~"
PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing, in pieces of at most ``size`` bytes.

    A chunk also ends inside every text that looks like the start of a record, so that a version line
    in an archive always starts one.
    """
    out, at = [], 0
    while at < len(payload):
        end = min(at + size, len(payload))
        mark = payload.find(VERSION, at, end)
        end = mark + 4 if mark >= 0 else end
        while end < len(payload) and payload[end] & 0xC0 == 0x80 and end > at + 1:
            end -= 1
        out.append(b"%x\r\n%b\r\n" % (end - at, payload[at:end]))
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; an error if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its size says")
        out.append(body[line + 2 : at])
        at += 2


def record(headers: dict, block: bytes) -> bytes:
    lines = [b"%b: %b\r\n" % (name, value) for name, value in headers.items() if value is not None]
    return b"%b%bContent-Length: %d\r\n\r\n%b" % (VERSION, b"".join(lines), len(block), block)


def escaped(text: str | None, safe: str = "") -> bytes | None:
    return None if text is None else quote(text, safe=safe).encode()


def new_id() -> bytes:
    return b"<%b>" % uuid.uuid4().urn.encode()


def page_records(page_id: str | None, url: str | None, payload: bytes, original: dict | None, date: bytes, segment_bytes: int):
    """The records of one page: a revisit, or a response and as many continuations as it takes."""
    own = new_id()
    common = {b"WARC-Record-ID": own, b"WARC-Date": date, b"WARC-Target-URI": escaped(url, URL_CHARACTERS),
              b"WARC-Payload-Digest": b"sha1:" + sha1_base32(payload).encode(), b"Page-ID": escaped(page_id)}
    if original is not None:
        yield record({b"WARC-Type": b"revisit", **common, b"WARC-Profile": PROFILE, b"WARC-Refers-To-Date": date,
                      b"WARC-Refers-To-Target-URI": escaped(original["url"], URL_CHARACTERS), b"Refers-To-Page-ID": escaped(original["id"])}, b"")
        return
    block = HTTP + chunked(payload, segment_bytes)
    cuts = [0]
    while cuts[-1] < len(block):
        end = min(cuts[-1] + segment_bytes, len(block))
        while end < len(block) and block[end] & 0xC0 == 0x80 and end > cuts[-1] + 1:
            end -= 1
        cuts.append(end)
    for number, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        segment = {b"WARC-Segment-Number": b"%d" % number} if len(cuts) > 2 else {}
        if number == len(cuts) - 1 > 1:
            segment[b"WARC-Segment-Total-Length"] = b"%d" % len(block)
        if number == 1:
            yield record({b"WARC-Type": b"response", **common, b"Content-Type": b"application/http;msgtype=response", **segment}, block[start:end])
        else:
            yield record({b"WARC-Type": b"continuation", b"WARC-Record-ID": new_id(), b"WARC-Date": date,
                          b"WARC-Segment-Origin-ID": own, **segment}, block[start:end])


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", least_bytes: int = 0, segment_bytes: int = 1 << 16) -> None:
    """Write ``pages`` to a new folder of gzipped WARC files.

    The payload of a record is the page's html in UTF-8, empty for null. Of pages with the same
    payload, of ``least_bytes`` or more, that with the smallest id becomes a response, and the others
    become revisits that refer to it; pages without an id are always responses. A block of over
    ``segment_bytes`` goes on in continuation records, so no record is large. Every row has records of
    its own, with new record ids, also if it repeats another; the page's id is in the field ``Page-ID``.
    All records bear the time of this call. An empty table gives an archive without records.
    """
    page = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    large = page.where(F.octet_length("html") >= least_bytes).select("id", "url", F.sha2("html", 256).alias("digest"))
    first = large.where("id is not null").groupBy("digest").agg(F.min(F.struct("id", "url")).alias("first"))
    original = F.struct(F.col("first.id").cast("string").alias("id"), "first.url").alias("original")
    revisits = large.join(first, "digest").where("id > first.id").select("id", "digest", original).distinct()
    revisits = kept(revisits, "revisits")  # few enough, they are broadcast, and the pages stay where they are
    told = page.withColumn("digest", F.sha2("html", 256)).join(revisits, ["id", "digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ").encode()

    def batches(parts):
        for rows in parts:
            ids, urls, originals = (rows.column(i).to_pylist() for i in (0, 1, 3))
            for each in zip(ids, urls, utf8(rows.column(2)), originals):
                yield pa.RecordBatch.from_arrays([pa.array([r.decode() for r in page_records(*each, date, segment_bytes)])], ["value"])

    lines = told.select(F.col("id").cast("string"), "url", "html", "original").mapInArrow(batches, "value string")
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC 1.1 files as ``(headers, block)``, headers with lower-case names.

    Files are split at the version line, so large ones can be read in parts unless they are gzipped. Where a record is shorter
    than it says, its text was split by a payload that holds a version line, and the job stops.
    """

    def batches(parts):
        for rows in parts:
            split = [text.partition(b"\r\n\r\n") for text in utf8(rows.column(0)) if text]
            headers = [[tuple(x.strip().decode() for x in line.split(b":", 1)) for line in head.split(b"\r\n")] for head, _, _ in split]
            headers = [[(name.lower(), value) for name, value in each] for each in headers]
            blocks = []
            for each, (_, _, block) in zip(headers, split):
                length = int(dict(each)["content-length"])
                if len(block) < length:
                    raise ValueError(f"{dict(each).get('warc-record-id')} has {len(block)} bytes of {length}")
                blocks.append(block[:length])
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.binary())], ["headers", "block"])

    text = spark.read.option("lineSep", VERSION.decode()).text(path)
    return text.mapInArrow(batches, "headers map<string,string>, block binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload, payload_digest)`` of an archive's pages.

    Continuation records are grouped with the record that they continue, put in the order of their
    segment numbers and held against the total length; then the chunked transfer framing is decoded.
    The payload must have the digest that its record states. A missing segment, a wrong length and a
    wrong digest stop the job. Ids are strings, null for pages without one, and revisits have a null
    payload. A record that the archive holds twice is read as one.
    """
    field = lambda name: F.col("headers")[name]
    header = lambda name: field(f"warc-{name}")
    records = read_records(spark, path).select(
        header("record-id").alias("record"), header("type").alias("record_type"), header("target-uri").alias("url"),
        field("page-id").alias("page_id"), field("refers-to-page-id").alias("refers_to"), header("payload-digest").alias("digest"),
        F.coalesce(header("segment-origin-id"), header("record-id")).alias("origin"),
        F.coalesce(header("segment-number").cast("int"), F.lit(1)).alias("number"),
        header("segment-total-length").cast("long").alias("total"), "block")
    own = ["record_type", "page_id", "url", "refers_to", "digest"]
    first = F.col("number") == 1
    whole = records.groupBy("origin").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in own],
        F.max("total").alias("total"), F.sort_array(F.collect_set(F.struct("number", "block"))).alias("segments"))

    def batches(parts):
        for rows in parts:
            out = []
            for row in rows.to_pylist():
                blocks = [segment["block"] for segment in row["segments"]]
                block, payload = b"".join(blocks), None
                if [s["number"] for s in row["segments"]] != [*range(1, len(blocks) + 1)] or row["total"] not in (None, len(block)):
                    raise ValueError(f"{row['origin']} lacks a segment: it has {len(block)} bytes of {row['total']}")
                if row["record_type"] == "response":
                    payload = unchunked(block.partition(b"\r\n\r\n")[2])
                    if "sha1:" + sha1_base32(payload) != row["digest"]:
                        raise ValueError(f"the payload of {row['origin']} doesn't have its digest")
                page, url, target = (row[c] and unquote(row[c]) for c in ("page_id", "url", "refers_to"))
                out.append((page, url, row["record_type"], target, payload, row["digest"][5:]))
            columns = zip(*out) if out else [[]] * 6
            kinds = [pa.string()] * 4 + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_digest"]
    return whole.mapInArrow(batches, "page_id string, url string, record_type string, refers_to string, payload binary, payload_digest string")
