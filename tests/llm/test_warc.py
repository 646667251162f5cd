import base64
import hashlib
import struct

import pytest
import zstandard

from tabulae.llm import jobs, warc
from tabulae.session import fresh_dir

SCHEMA = "page_id long, url string, html string"


def archived(spark, pages):
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), path)
    read = warc.read_archives(spark, path).withColumns({c: warc.page_number(c) for c in ("record_id", "refers_to")})
    return path, {r.record_id: r for r in read.collect()}


def test_pages_survive_the_archive(spark):
    long = "<p>long</p>" * 100
    pages = [(i, f"http://x/{i}?q=é \r\n", f"<html>page {i} é\r\n\r\nWARC/1.1</html>") for i in range(200)]
    pages += [(300, None, None), (301, "", ""), (302, "u", "short"), (303, "u", "short"), (304, "u", "é" * 3_000_000)]
    pages += [(i, "u", long) for i in (310, 399, 350)] + [(320, "u", "x" * 999), (321, "u", "x" * 999), (322, "u", "é" * 500), (323, "u", "é" * 500)]
    _, got = archived(spark, pages)
    assert len(got) == len(pages)
    origin = {310: 399, 350: 399, 322: 323}
    for page_id, _, html in pages:
        row, payload = got[page_id], (html or "").encode()
        assert (row.fault, row.payload_bytes, row.payload_sha1) == (None, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", origin[page_id]) if page_id in origin else ("response", None))
        assert row.payload == (None if page_id in origin else payload)


def test_no_pages(spark):
    assert archived(spark, [])[1] == {}


RECORD = warc._record(7, "http://x", b"body", None, "2020-01-01T00:00:00Z")


@pytest.mark.parametrize(
    "damaged",
    [b"", RECORD[:-1], RECORD + b"x", RECORD.replace(b"body", b"bodx"), RECORD.replace(b"Content-Length: 4", b"Content-Length: 5"), RECORD.replace(b"WARC/1.1", b"HTTP/1.1")],
)
def test_damaged_records_are_named(damaged):
    assert warc.parse_record(RECORD).get("fault") is None
    assert warc.parse_record(damaged)["fault"]


def test_a_cut_off_archive_keeps_its_whole_records(spark, tmp_path):
    path, got = archived(spark, [(i, "u", f"page {i}") for i in range(9)])
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    whole = max((bytes(f.content) for f in files), key=len)
    (tmp_path / "cut.warc.zst").write_bytes(whole[:-20])
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert rows[-1].fault and all(r.fault is None for r in rows[:-1])


def other_record(kind, block, **headers):
    """A record as other tools write them; made up for the test."""
    names = {"warc_type": kind, "warc_record_id": f"<urn:uuid:{kind}-1>", "content_length": len(block)} | headers
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in names.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


HTTP = {"Content_Type": "application/http; msgtype=response"}
SHA1 = base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest()).decode()
OTHERS = [
    other_record("warcinfo", b"software: made-up/1\r\n", Content_Type="application/warc-fields"),
    other_record("request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", Content_Type="application/http; msgtype=request"),
    other_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>hi</p>", **HTTP, WARC_Payload_Digest=f"sha1:{SHA1}"),
    other_record("resource", b"\x00\x01", Content_Type="image/x", WARC_Payload_Digest="sha256:00"),
    other_record("revisit", b"", WARC_Refers_To="<urn:uuid:response-1>"),
    other_record("metadata", b"a: b", WARC_Target_URI="http://x/\r\n  long"),
]


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools(spark, tmp_path, packed):
    raw = zstandard.train_dictionary(2_000, [r * 3 + str(i).encode() for i, r in enumerate(OTHERS * 40)])
    stored = zstandard.compress(raw.as_bytes()) if packed else raw.as_bytes()
    frames = [zstandard.ZstdCompressor(dict_data=raw).compress(record) for record in OTHERS]
    opening = struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored
    (tmp_path / "other.warc.zst").write_bytes(opening + b"".join(frames))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r.fault for r in rows] == [None] * len(OTHERS)
    assert [r.record_id for r in rows] == [f"urn:uuid:{r.record_type}-1" for r in rows]
    got = {r.record_type: r for r in rows}
    assert (got["response"].payload, got["response"].payload_bytes) == (b"<p>hi</p>", 9)
    assert (got["request"].payload, got["resource"].payload, got["metadata"].url) == (b"", b"\x00\x01", "http://x/  long")
    assert (got["revisit"].refers_to, got["revisit"].payload, got["revisit"].payload_sha1) == ("urn:uuid:response-1", None, None)


def test_job_tells_each_page_from_its_record(spark, tmp_path):
    html = "<p>same</p>" * 100
    pages = [(1, "u", html), (2, None, None), (5, "u", html)]
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    digest = [hashlib.sha1(text.encode()).hexdigest() for text in (html, "")]
    assert sorted(map(tuple, jobs.page_archives(spark, str(tmp_path)).collect())) == [
        (1, 1100, digest[0], "revisit", 5), (2, 0, digest[1], "response", None), (5, 1100, digest[0], "response", None)
    ]
