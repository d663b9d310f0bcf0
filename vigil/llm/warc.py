"""Writing web pages to WARC archives and reading archives back."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from vigil.llm.common import map_rows, staged
from vigil.session import work_dir
from vigil.sources.tables import read_table

# A payload of fewer bytes is stored each time: a revisit record would take as much room.
REVISIT_MIN_BYTES = 100
ARCHIVE_BYTES = 256 * 1024 * 1024
CHUNK_BYTES = 256 * 1024
END = b"\r\n\r\n"
ID_URI = "urn:x-page:"

ARCHIVE_SCHEMA = StructType([StructField("path", StringType()), StructField("records", LongType())])
RECORD_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()), StructField("record_type", StringType()),
    StructField("refers_to", LongType()), StructField("payload_bytes", LongType()),
    StructField("payload_digest", StringType()), StructField("payload", BinaryType())])


def mark_revisits(pages: DataFrame, min_bytes: int = REVISIT_MIN_BYTES) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to rows of (page_id, url, payload).

    Of the pages with one payload, that with the smallest id is stored, and the others refer
    to it. Rows that repeat the stored page's id are stored too. Only digests and ids are
    grouped, and adaptive execution splits the join when one payload is very common.
    """
    digested = pages.withColumn("digest", F.sha2("payload", 256))
    first = (digested.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return digested.join(first, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, with the payload's length, and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{ID_URI}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())])
    return head.encode() + END + block + END


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``mark_revisits`` as archives in ``folder`` and return their paths.

    Each task writes files of its own, with one gzip member per record, and starts another at
    ``ARCHIVE_BYTES``. A task that is run again writes new files. Only the files of tasks that
    ended are in the result, so stage it before reading. ``folder`` is a URI or a path that all
    executors share.
    """
    def write(batches):
        import pyarrow as pa
        store, base = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            pafs.LocalFileSystem(), folder)
        store.create_dir(base)
        paths, counts, out = [], [], None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    paths.append(f"{folder}/{name}")
                    counts.append(0)
                out.write(gzip_member(record_bytes(*(v.as_py() for v in row))))
                counts[-1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())],
                                         names=["path", "records"])
    columns = rows.select("page_id", "url", "payload", "digest", "refers_to")
    return columns.mapInArrow(write, ARCHIVE_SCHEMA)


class ArchiveReader:
    """Reads the records of an archive in order, inflating a chunk at a time."""

    def __init__(self, source):
        self.source = source
        self.packed = b""

    def records(self, with_payload: bool = False) -> Iterator[tuple]:
        while self.packed or self.refill():
            yield read_record(self.inflate(), with_payload)

    def refill(self) -> bool:
        self.packed = self.source.read(CHUNK_BYTES)
        return bool(self.packed)

    def inflate(self) -> Iterator[bytes]:
        """The content of the gzip member that starts here, in pieces."""
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not self.packed and not self.refill():
                raise ValueError("the archive ends inside a record")
            piece = unpacker.decompress(self.packed, CHUNK_BYTES)
            self.packed = unpacker.unconsumed_tail or unpacker.unused_data
            yield piece


def read_head(pieces: Iterator[bytes], rest: bytes = b"") -> tuple[dict[str, str], bytes]:
    """The named fields up to the empty line, and what was read beyond it."""
    while END not in rest:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record ends inside its head")
        rest += piece
    head, _, rest = rest.partition(END)
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def page_of(field: str | None) -> int | None:
    number = (field or "").removeprefix("<" + ID_URI).removesuffix(">")
    return int(number) if number else None


def read_record(pieces: Iterator[bytes], with_payload: bool) -> tuple:
    """Frame one record by its content length and verify its digests."""
    fields, rest = read_head(pieces)
    left = int(fields["content-length"])
    block, payload, kept = hashlib.sha256(), hashlib.sha256(), []
    http, body = b"", False
    while True:
        part, rest = rest[:left], rest[left:]
        left -= len(part)
        block.update(part)
        if not body:
            http += part
            if END in http:
                http, _, part = http.partition(END)
                body = True
        if body:
            payload.update(part)
            if with_payload:
                kept.append(part)
        if not left:
            break
        rest = next(pieces, None)
        if rest is None:
            raise ValueError("a record is shorter than its content length")
    while (more := next(pieces, None)) is not None:
        rest += more
    if rest != END:
        raise ValueError("a record does not end where its content length says")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    stored = fields["warc-type"] == "response"
    if "sha256:" + block.hexdigest() != fields["warc-block-digest"] or stored and payload.hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    size = next(int(v) for k, _, v in (x.partition(":") for x in http.decode().split("\r\n"))
                if k.lower() == "content-length")
    url = fields.get("warc-target-uri")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return (page_of(fields["warc-record-id"]), url, fields["warc-type"], page_of(fields.get("warc-refers-to")),
            size, digest, b"".join(kept) if with_payload and stored else None)


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the archives in ``path``: one task reads one archive from start to end.

    ``payload`` is null unless asked for, and null for revisits. A damaged archive fails the job.
    """
    def read(path):
        store, name = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
            pafs.LocalFileSystem(), path)
        with store.open_input_stream(name, compression=None) as source:
            yield from ArchiveReader(source).records(with_payload)
    return map_rows(archives.select("path"), read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to new archives in the checkpoint folder; return their paths.

    A null html is stored as an empty payload, and null ids and addresses come back as null.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = mark_revisits(pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload")))
    return staged(spark, write_archives(rows, work_dir(spark, "llm", "warc", fresh=True)), "warc-list")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``pages``, archived and read back."""
    archives = archive_pages(spark, read_table(spark, tables_dir, "pages"))
    spread = archives.repartition(max(1, archives.count()), "path")
    return read_archives(spread).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
