"""Web archives: writing WARC files, making single-stream gzip files seekable, and reading them.

Spark's text writer gives archives whose whole file is one gzip stream, as many tools do. Those
can only be read from the start. ``normalised`` inflates such a stream once, writes every record
as a gzip member of its own, and puts an index of offsets beside the archive, so that any record
can then be read alone.

Files are opened through ``pyarrow.fs``, which reads the same URIs as Spark; each is written under
a name of its own first and then moved, so a task that runs again replaces it whole.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import new_run_dir

REVISIT_FROM_BYTES = 100
ARCHIVED_AT = "2024-01-01T00:00:00Z"
BLOCK = 1 << 20
BREAK = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MEMBER = "archive string, member_offset long, member_bytes long, record_id string, record_type string"
RECORD = """record_id string, record_type string, refers_to string, target_uri string,
    payload_digest string, payload_bytes long, payload binary"""


def with_revisits(pages: DataFrame, from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Adds ``payload_digest, payload_bytes, refers_to`` to rows ``page_id, url, html``.

    Of pages with equal payloads of at least ``from_bytes``, all refer to the smallest page_id but
    that one itself. Only digests that occur twice are joined back.
    """
    digested = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
            "payload_digest": F.sha2("html", 256), "payload_bytes": F.octet_length("html").cast("long")})
    firsts = (digested.where(F.col("payload_bytes") >= from_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return digested.join(firsts, "payload_digest", "left").withColumn(
        "refers_to", F.when(repeats, F.col("first"))).drop("first")


def record_text(date: str = ARCHIVED_AT) -> Column:
    """WARC record of a row from ``with_revisits``, without the blank lines that end it."""
    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), name("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(headers, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """One WARC record for each row of ``page_id, url, html``, in files of one gzip stream each."""
    with_revisits(pages).select(record_text()).write.option("compression", "gzip").option(
        "lineSep", BREAK.decode()).text(folder)


def archive_files(spark: SparkSession, folder: str, pattern: str = "*.gz") -> DataFrame:
    """``path`` of the archives in a folder, dealt to tasks by size; their contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")


class Stream:
    """Bytes of a gzip file, inflated as they are asked for; any number of members."""

    def __init__(self, source: BinaryIO):
        self.source, self.held, self.inflater = source, bytearray(), zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate another piece; False at the end of the file."""
        data = self.inflater.unconsumed_tail
        if self.inflater.eof:
            data, self.inflater = self.inflater.unused_data, zlib.decompressobj(31)
        data = data or self.source.read(BLOCK)
        if not data:
            return False
        self.held += self.inflater.decompress(data, BLOCK)
        return True

    def head(self) -> bytes | None:
        """The next record's headers with the blank line after them; None at the end."""
        while True:
            while self.held[:2] == b"\r\n":
                del self.held[:2]
            end = self.held.find(BREAK)
            if end > 0:
                head = bytes(self.held[:end + 4])
                del self.held[:end + 4]
                return head
            if not self.more():
                if self.held.strip():
                    raise ValueError("archive ends inside a record's headers")
                return None

    def body(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            if not self.held and not self.more():
                raise ValueError("archive ends inside a record")
            piece = bytes(self.held[:length])
            del self.held[:length]
            length -= len(piece)
            yield piece


def fields(head: bytes) -> dict[str, str]:
    """Header fields by name in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def rewrite(path: str, folder: str) -> list[dict]:
    """Write each record of an archive as its own member to ``folder``, with an index beside it."""
    store, source = fs.FileSystem.from_uri(path)
    target_store, target = fs.FileSystem.from_uri(folder)
    stem = f"{target}/{re.sub(r'[.](txt|warc)?[.]?gz$', '', path.rpartition('/')[2])}"
    own = f"{target}/.{uuid.uuid4().hex}"
    index, offset = [], 0
    with store.open_input_stream(source, compression=None) as raw, target_store.open_output_stream(own, compression=None) as out:
        stream = Stream(raw)
        while (head := stream.head()) is not None:
            about = fields(head)
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            size = out.write(packer.compress(head))
            for piece in stream.body(int(about["content-length"])):
                size += out.write(packer.compress(piece))
            size += out.write(packer.compress(BREAK) + packer.flush())
            index.append({"archive": f"{folder}/{stem.rpartition('/')[2]}.warc.gz", "member_offset": offset,
                          "member_bytes": size, "record_id": about.get("warc-record-id"),
                          "record_type": about.get("warc-type")})
            offset += size
    target_store.move(own, f"{stem}.warc.gz")
    with target_store.open_output_stream(own, compression=None) as out:
        for row in index:
            out.write(json.dumps(row).encode() + b"\n")
    target_store.move(own, f"{stem}.index.json")
    return index


def normalised(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite all archives of ``source`` into ``folder`` and return the index of their records.

    ``archive, member_offset, member_bytes, record_id, record_type``. A record is streamed from one
    file to the other, so memory does not grow with files or records. An archive that breaks off
    is an error.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                yield pa.RecordBatch.from_pydict({"records": [len(rewrite(name, folder))]})

    archive_files(spark, source).mapInArrow(each, "records long").agg(F.sum("records")).collect()
    return spark.read.schema(MEMBER).option("pathGlobFilter", "*.index.json").json(folder)


def read_members(path: str) -> Iterator[dict]:
    """All records of a normalised archive, each read by its place in the index."""
    store, source = fs.FileSystem.from_uri(path)
    with store.open_input_stream(source.removesuffix(".warc.gz") + ".index.json") as index:
        places = [json.loads(line) for line in index.read().splitlines()]
    with store.open_input_file(source) as archive:
        for place in places:
            data = zlib.decompress(archive.read_at(place["member_bytes"], place["member_offset"]), 31)
            head, _, block = data.partition(BREAK)
            about = fields(head)
            http, _, payload = block[:int(about["content-length"])].partition(BREAK)
            whole = about["warc-type"] == "response"
            yield {"record_id": about.get("warc-record-id"), "record_type": about["warc-type"],
                   "refers_to": about.get("warc-refers-to"), "target_uri": about.get("warc-target-uri"),
                   "payload_digest": about["warc-payload-digest"].removeprefix("sha256:"),
                   "payload_bytes": int(fields(http)["content-length"]), "payload": payload if whole else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of normalised archives: RECORD. A revisit has no payload, but its digest and length."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(name, pa.string()) for name in (
            "record_id", "record_type", "refers_to", "target_uri", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in read_members(path):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > 4 * BLOCK or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return archive_files(spark, folder, "*.warc.gz").mapInArrow(each, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` as archives, normalise them, and return what reading them back gives.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``, one row for each page. The
    digest and length of a response are those of the payload read. A null html is an empty payload;
    a null url gives a record without target; rows without page_id keep none.
    """
    folder = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{folder}/streams")
    normalised(spark, f"{folder}/streams", f"{folder}/members")

    def number(name: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(.*)>$', 1) as long)")

    return read_archives(spark, f"{folder}/members").select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
