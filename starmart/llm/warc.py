"""Web archives: pages as WARC records, and compressed archives rewritten for random access.

A WARC file that was compressed as one gzip stream can only be read from its start. The normaliser
inflates such a stream once, writes every record as a gzip member of its own and notes offset and
length of each in an index beside the file, so readers can open any record at once.

Files are written by the tasks through Arrow's file systems (local and mounted folders, HDFS, S3,
GCS). A file's name is new for each attempt of a task and counts only once the task reports it, so
attempts that were lost or repeated leave nothing behind that is read.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import new_run_dir
from starmart.llm.tables import small_side, stored

FILE_BYTES = 64 << 20  # payload that one archive holds before the next begins
LEAST_PAYLOAD = 0  # smaller payloads are stored in full even if another record has the same
PART_BYTES = 8 << 20  # compressed records that a task reads back, on average
_CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS

_INDEX = "file string, offset long, length long"


def _open(uri: str, how: str):
    system, path = fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", uri))
    if how == "write":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def _record(page_id: int, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``response``, whose block then holds the HTTP head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
    ]
    if response is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{response}>"]
    block = head if response is not None else head + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(root: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out, size = [], None, 0
        for batch in batches:
            for page_id, url, html, response in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    files.append(f"{root}/streams/{uuid.uuid4().hex}.warc.gz")
                    out, gzip = _open(files[-1], "write"), zlib.compressobj(1, wbits=_GZIP)
                record = _record(page_id, url, (html or "").encode(), response, date)
                out.write(gzip.compress(record))
                size += len(record)
                if size >= FILE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out, size = None, 0
        if out is not None:
            out.write(gzip.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])

    return write


class _Inflated(io.RawIOBase):
    """The content of a gzip file, of one or many members, inflated as it is read."""

    def __init__(self, raw):
        self.raw, self.gzip, self.rest = raw, zlib.decompressobj(_GZIP), b""

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while True:
            data = self.rest or self.raw.read(_CHUNK)
            if not data:
                return 0
            if self.gzip.eof:
                self.gzip = zlib.decompressobj(_GZIP)
            got = self.gzip.decompress(data, len(into))
            self.rest = self.gzip.unconsumed_tail or self.gzip.unused_data
            if got:
                into[: len(got)] = got
                return len(got)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Every record of an uncompressed WARC stream: headers by lower-case name, block, and its own bytes."""
    while True:
        head = [stream.readline()]
        while head[-1] in (b"\r\n", b"\n"):  # blank lines between records
            head = [stream.readline()]
        if not head[0]:
            return
        while head[-1] not in (b"\r\n", b"\n", b""):
            head.append(stream.readline())
        pairs = (line.decode("utf-8", "replace").partition(":") for line in head[1:-1])
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the archive ends within a record")
        yield fields, block, b"".join(head) + block + b"\r\n\r\n"


def _normalise(root: str):
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target, at, index = f"{root}/records/{uuid.uuid4().hex}.warc.gz", 0, []
                with _open(source, "read") as raw, _open(target, "write") as out:
                    for _, _, record in read_records(io.BufferedReader(_Inflated(raw), _CHUNK)):
                        gzip = zlib.compressobj(wbits=_GZIP)
                        member = gzip.compress(record) + gzip.flush()
                        out.write(member)
                        index.append((at, len(member)))
                        at += len(member)
                with _open(f"{target}.idx", "write") as out:
                    out.write("".join(f"{a} {n}\n" for a, n in index).encode())
                offsets, lengths = zip(*index) if index else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([target] * len(index), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["file", "offset", "length"],
                )

    return normalise


def normalise_archives(files: DataFrame, root: str) -> DataFrame:
    """Rewrite the gzipped WARC files that column ``file`` names below ``root``, each record a member of its own.

    Returns the index: ``file``, ``offset``, ``length`` of every record. The same index lies beside
    each file as ``.idx``, one line a record. One record is held in memory at a time.
    """
    named = stored(files.select("file").where("file is not null"))
    spread = named.repartition(max(1, named.count()), "file")  # names are tiny, but each stands for much work
    return stored(spread.mapInArrow(_normalise(root), _INDEX))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = re.compile(r"<urn:page:(-?\d+)>")
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    name = opened = None
    for batch in batches:
        rows = []
        for file, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
            if file != name:
                name, opened = file, _open(file, "read")
            opened.seek(offset)
            for fields, block, _ in read_records(io.BytesIO(zlib.decompress(opened.read(length), _GZIP))):
                head, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                refers = number.match(fields.get("warc-refers-to", ""))
                if not refers and (len(payload) != size or b32encode(sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"damaged record at {offset} of {file}")
                rows.append((int(number.match(fields["warc-record-id"])[1]), size, digest, fields["warc-type"], refers and int(refers[1])))
        columns = list(zip(*rows)) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_archives(index: DataFrame) -> DataFrame:
    """One row per indexed record: ``page_id``, size and digest of its payload, type, and the page it refers to.

    Payloads are checked against their digests; a damaged record is an error.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    part = F.floor(F.col("offset") / PART_BYTES)
    parts = max(1, (index.agg(F.sum("length")).first()[0] or 0) // PART_BYTES)
    return index.repartition(parts, "file", part).sortWithinPartitions("file", "offset").mapInArrow(_read, schema)


def write_archives(pages: DataFrame, root: str, least: int = LEAST_PAYLOAD) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as gzipped WARC files below ``root``; returns their names in ``file``.

    A null ``html`` is an empty payload. Of pages with equal payloads of at least ``least`` bytes
    the one with the largest id holds the payload, the others revisit it.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    holders = keyed.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    shared = small_side(stored(holders.where("n > 1").drop("n")))
    refers = F.when(F.col("size") >= least, F.nullif("holder", "page_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = keyed.join(shared, "digest", "left").select("page_id", "url", "html", refers.alias("response"))
    return stored(rows.mapInArrow(_write(root, date), "file string"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, rewrite the archives record by record, and read them back through their index."""
    root = new_run_dir(spark, "archives")
    files = write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), root)
    return read_archives(normalise_archives(files, root))
