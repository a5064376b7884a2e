"""WARC archives: written one gzip member a record, read back in one pass.

A page is a response record, or a revisit record when another page with the
same payload stands for it.  Tasks write whole archive files of their own into
a folder that all executors share and report them in a manifest; files of
attempts that never reported are not read.  The reader goes through a file in
small pieces: it inflates member by member, frames the record by its
Content-Length and checks the digests, holding one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 16
SALTS = 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers and leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{RECORD_URN}{page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")
    fields["WARC-Payload-Digest"] = _sha1(payload)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{RECORD_URN}{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"WARC-Block-Digest": _sha1(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of one gzip member after the other."""
    held = file.read(CHUNK)

    def member() -> Iterator[bytes]:
        nonlocal held
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not held and not (held := file.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            piece, held = inflate.decompress(held), inflate.unused_data
            yield piece

    while held or (held := file.read(CHUNK)):
        yield member()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, checked against length and digests."""
    for pieces in _members(file):
        got = bytearray()
        while (end := got.find(b"\r\n\r\n")) < 0:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("a record has no end of header")
            got += piece
        version, *lines = got[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        for piece in pieces:
            got += piece
        length = int(fields["Content-Length"])
        block = bytes(got[end + 4:end + 4 + length])
        if not version.startswith("WARC/") or len(block) != length or got[end + 4 + length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('WARC-Record-ID')}: the record does not have its stated length")
        payload = block.partition(b"\r\n\r\n")[2]
        if _sha1(block) != fields["WARC-Block-Digest"] or (fields["WARC-Type"] == "response" and _sha1(payload) != fields["WARC-Payload-Digest"]):
            raise ValueError(f"{fields['WARC-Record-ID']}: a digest does not match")
        yield fields, block


def file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Spark writes local folders as file:/path, which other libraries want as file:///path."""
    if folder.startswith("file:/"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


def with_originals(pages: DataFrame, least: int = 1000) -> DataFrame:
    """`pages` (page_id, url, html) with `refers_to`: of equal payloads of `least` bytes or more, the largest page_id.

    Null for that page itself and for pages without an equal.  The join is
    salted, so one payload may fill any share of the table.
    """
    digest = F.when(F.octet_length("html") >= least, F.sha1(F.encode("html", "UTF-8")))
    slim = pages.select("page_id", digest.alias("digest")).filter("digest is not null")
    same = slim.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    salted = same.select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    marked = pages.select("page_id", "url", "html", digest.alias("digest"), F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return marked.join(salted, ["digest", "salt"], "left").select(
        "page_id", "url", "html", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write each row of `pages` (page_id, url, html) as a record; returns the manifest (path, records).

    `folder` has to be one that every executor reaches.  A null html is an
    empty payload, a null url leaves the field out, and rows that repeat a
    page_id are records of their own.
    """
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    out.write(record_bytes(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                    n += 1
        if n:
            yield pa.RecordBatch.from_pydict({"path": [path.rsplit("/", 1)[1]], "records": [n]})

    manifest = f"{folder}/manifest"
    with_originals(pages, least).mapInArrow(write, "path string, records long").write.parquet(manifest)
    return spark.read.schema("path string, records long").parquet(manifest)


def _typed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _number(urn: str | None) -> int | None:
    return None if urn is None else int(urn.strip("<>").removeprefix(RECORD_URN))


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Every record of the archives in `manifest`.

    Columns: page_id, url, record_type, refers_to, payload_digest (hex),
    payload_bytes (of the full payload, also for revisits) and payload (null
    for revisits).  A damaged record stops the job.
    """
    shape = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    names = [c.split()[0] for c in shape.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows: list[tuple] = []
                size = 0
                with files.open_input_stream(f"{root}/{path}", compression=None) as file:
                    for fields, block in read_records(file):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        rows.append((_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _number(fields.get("WARC-Refers-To")),
                                     base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                                     int(head.rpartition(b"Content-Length: ")[2]), payload if fields["WARC-Type"] == "response" else None))
                        size += len(payload)
                        if size > 1 << 23:
                            yield _typed(rows, names)
                            rows, size = [], 0
                if rows:
                    yield _typed(rows, names)

    n_files = max(1, manifest.count())
    return manifest.repartition(n_files, F.xxhash64("path")).mapInArrow(read, shape)
