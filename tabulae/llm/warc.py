"""Web archives in Zstandard-compressed WARC files, written and read by Spark.

An archive opens with a skippable frame that holds the dictionary its records are
compressed with; then each record is one frame.  Archives are written through
Spark's text writer, so they land on any file system that Spark can write to, and
only once, even if a task is repeated.  The writer ends every line with the line
separator, which here is itself an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
ARCHIVE_BYTES = 8_000_000
# The dictionary is trained on this many pages, cut to a few kilobytes each.
SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 1_000, 4_000, 65_536
_FED = 1 << 16

LEAST_REVISIT = 1_000
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_sha1 string, payload binary, fault string"
_ZSTD_MAGIC = struct.pack("<I", 0xFD2FB528)


def _dictionary(pages: DataFrame) -> bytes:
    samples = [r[0].encode() for r in pages.select(F.substring("html", 1, SAMPLE_CHARS)).filter("length(html) > 0").limit(SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few pages to train on: their text serves as it is
        return b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1\r\nWARC-Type: response\r\n"


def _record(page_id: int, url: str | None, payload: bytes, origin: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if origin is not None else http + payload
    headers = {
        "WARC-Type": "response" if origin is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if origin is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_RECORD_ID}{origin}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to archives of about ``ARCHIVE_BYTES`` in the new folder ``path``.

    ``pages`` has a unique, non-null ``page_id``, a ``url`` and an ``html``; a null url or
    page is empty.  Of the pages with equal contents of at least ``LEAST_REVISIT`` bytes,
    the one with the largest id is stored, and the others refer to it.  ``date`` is the
    time of capture that all records carry.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    given = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= LEAST_REVISIT
    shared = given.filter(long_enough).groupBy("digest").agg(F.max("page_id").alias("origin"), F.count("*").alias("n")).filter("n > 1")
    records = given.join(shared.drop("n"), "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("origin") != F.col("page_id"), F.col("origin")).alias("origin")
    )
    dictionary = _dictionary(pages)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=True)
        opening = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        frames, size = [opening], 0
        for batch in batches:
            for page_id, url, payload, origin in zip(*(c for c in batch.columns), strict=True):
                record = _record(page_id.as_py(), url.as_py(), payload.as_py(), origin.as_py(), date)
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])
                    frames, size = [opening], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])

    archives = records.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def _frames(archive: memoryview) -> Iterator[bytes]:
    """The contents of the frames of an archive, decompressed with its own dictionary."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(archive[8 : 8 + size])
                if content.startswith(_ZSTD_MAGIC):  # a dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the last frame is cut off")
            fed = archive[at : at + _FED]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def page_number(record_id: Column | str) -> Column:
    """The page that a ``record_id`` of :func:`write_archives` names; null for other ids."""
    return F.regexp_extract(record_id, rf"^{_RECORD_ID}(-?\d+)$", 1).try_cast("long")


def _fields(lines: list[str]) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with a space goes on with the one before."""
    joined = "\n".join(lines).replace("\n ", " ").replace("\n\t", " ").split("\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in joined) if colon}


def _sha1_hex(digest: str | None) -> str | None:
    """A labelled SHA-1 digest in hex; null if there is none or it is of another kind."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``fault`` says what is wrong with it, if anything is."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    headers = _fields(lines)
    kind = headers.get("warc-type")
    out = {"record_type": kind, "url": headers.get("warc-target-uri")}
    try:
        if not found or not version.startswith("WARC/"):
            raise ValueError("no WARC header")
        out |= {"record_id": headers["warc-record-id"].strip("<>"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None}
        length = int(headers["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError("the block is not as long as its header says")
        payload, http = rest[:length], {}
        if headers.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = _fields(head.decode(errors="replace").split("\r\n")[1:])
        told, size = _sha1_hex(headers.get("warc-payload-digest")), http.get("content-length")
        if kind == "revisit":
            return out | {"payload_bytes": int(size) if size else None, "payload_sha1": told}
        digest = hashlib.sha1(payload).hexdigest()
        out |= {"payload": payload, "payload_bytes": len(payload), "payload_sha1": digest}
        if "warc-truncated" not in headers and (told or digest) != digest:
            raise ValueError("the payload does not match its digest")
        if "warc-truncated" not in headers and kind == "response" and size and int(size) != len(payload):
            raise ValueError("the payload is not as long as its header says")
    except (KeyError, ValueError) as error:
        out["fault"] = f"{type(error).__name__}: {error}"
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, of any type and whichever tool wrote them.

    Returns ``record_id`` and ``refers_to`` without their brackets, ``record_type``, ``url``,
    ``payload_bytes`` and ``payload_sha1`` (for revisits those that the record tells of the
    full payload, null if it doesn't), ``payload`` (the body of HTTP messages, else the
    whole block; null for revisits) and ``fault``: null, or why a record or the rest of an archive can't be
    read.  Faulty records are returned with whatever fields could be read.
    """
    names = [part.split()[0] for part in _READ.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(part.split()[0], types[part.split()[1]]) for part in _READ.split(", ")])

    def rows(archive: memoryview) -> Iterator[dict]:
        try:
            yield from map(parse_record, _frames(archive))
        except (zstandard.ZstdError, ValueError, struct.error) as error:
            yield {"fault": f"{type(error).__name__}: {error}"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for row in rows(memoryview(content.as_buffer())):
                    held.append({name: row.get(name) for name in names})
                    size += len(row.get("payload") or b"")
                    if size > _FED << 6:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _READ)
