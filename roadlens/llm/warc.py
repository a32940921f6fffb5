"""WARC archives of web pages, written and read back in pieces of bounded size.

Archives are WARC 1.1 files with one gzip member for each record, the layout that common
readers expect. A page whose payload equals that of an earlier one is a revisit record that
only refers to it. Reading gives a table of chunks: a record's payload comes as rows of
record identifier and chunk number, each with the length and the SHA-256 digest of the payload
up to there. The last chunk of a record has its full digest. Each task reads its files in
fixed-size blocks straight from the shared store, so it never holds a whole record.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import cut_lineage, output_dir
from roadlens.sources.tables import read_table

from .texts import limit_batches

END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1 << 20
#: Columns of the chunk table.
CHUNKS = ("record_id string, record_type string, refers_to string, header_digest string, chunk long, "
          "data binary, bytes_so_far long, digest_so_far string, last boolean")


def store_of(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to) of every page whose payload an earlier page has, by its ``digest``.

    The first pages are stored before the join, so that a payload with very many copies is split.
    """
    large = pages.filter(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return large.join(cut_lineage(first), "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def record_parts(page: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> Iterator[bytes]:
    """A page's record in pieces: its headers, the payload unless the page is a revisit, and the end."""
    def urn(name: int | None) -> str:
        return f"<urn:page:{'' if name is None else name}>"

    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    address = re.sub(r"\s", "%20", url or "")  # a line end would begin a new header
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {urn(page)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: {urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else len(html))}"]
    yield "\r\n".join(lines).encode() + END + http
    for at in range(0, 0 if revisit else len(html), BLOCK):
        yield html[at:at + BLOCK]
    yield END


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload, a null
    url an empty one, and a page without an id is always a response. Rows that repeat a
    page_id are written as often, and an empty table gives an empty folder. ``date`` is the
    time of capture that the records name. A task names its file when it is complete, so one
    that is run again replaces it.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"payload_bytes": F.octet_length("html"), "digest": F.sha2("html", 256)})
    records = full.join(first_copies(full, least_bytes), "page_id", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "refers_to")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_of(path)
        name, count = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        unfinished = f"{folder}/_{uuid4().hex}"
        with store.open_output_stream(unfinished, compression=None) as file:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    member = zlib.compressobj(wbits=31)
                    for part in record_parts(*row, date):
                        file.write(member.compress(part))
                    file.write(member.flush())
                    count += 1
        store.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"records": [count]})

    store, folder = store_of(path)
    store.create_dir(folder)
    records.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def unzipped(file: BinaryIO) -> Iterator[bytes]:
    """The contents of a gzip file of any number of members, at most ``BLOCK`` bytes at a time."""
    member = zlib.decompressobj(31)
    while data := file.read(BLOCK):
        while data:
            yield member.decompress(data, BLOCK)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(31)


class Input:
    """Bytes that arrive in parts, taken by length or up to a mark."""

    def __init__(self, parts: Iterable[bytes]):
        self.parts, self.held = iter(parts), bytearray()

    def more(self) -> bool:
        part = next(self.parts, None)
        self.held += part or b""
        return part is not None

    def take(self, most: int) -> bytes:
        """So many bytes, or fewer at the end."""
        while len(self.held) < most and self.more():
            pass
        part = bytes(self.held[:most])
        del self.held[:most]
        return part

    def until(self, mark: bytes) -> bytes:
        """All bytes before the next ``mark``, which is skipped."""
        at = self.held.find(mark)
        while at < 0:
            searched = max(0, len(self.held) - len(mark))
            if not self.more():
                return self.take(len(self.held))
            at = self.held.find(mark, searched)
        part = bytes(self.held[:at])
        del self.held[:at + len(mark)]
        return part


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(parts: Iterable[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """The rows ``CHUNKS`` of WARC records that arrive in ``parts``."""
    source = Input(parts)
    while head := source.until(END):
        record = headers(head)
        http = source.until(END)
        left, number, size, digest = int(record["content-length"]) - len(http) - len(END), 0, 0, sha256()
        while True:
            data = source.take(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"the archive ends within record {record['warc-record-id']}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield (record["warc-record-id"].strip("<>"), record["warc-type"], record.get("warc-refers-to", "").strip("<>") or None,
                   record.get("warc-payload-digest", "").removeprefix("sha256:"), number, data, size, digest.hexdigest(), not left)
            number += 1
            if not left:
                break
        source.until(END)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = BLOCK, rows: int = 256) -> DataFrame:
    """The payloads of the gzipped archives in ``path`` as a table of chunks (see ``CHUNKS``).

    Each file is read from its start to its end by one task. A record without a payload has
    one empty chunk. ``rows`` is the number of chunks handed on at once.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, CHUNKS.split(", "))])

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for name in (name for files in batches for name in files.column(0).to_pylist()):
            store, file = store_of(name)
            with store.open_input_stream(file, compression=None) as opened:
                for row in read_records(unzipped(opened), chunk_bytes):
                    found.append(row)
                    if len(found) == rows or len(row[5]) == chunk_bytes:
                        yield batch(found)
                        found = []
        if found:
            yield batch(found)

    # Only the names are read here: Spark leaves out the contents, and shares out the files by size.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    return files.mapInArrow(read, CHUNKS)


def archive_report(chunks: DataFrame) -> DataFrame:
    """A row for each record of pages that ``write_archives`` wrote.

    Has ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A revisit has no payload of its own and takes its length from the record it refers to.
    """
    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    records = cut_lineage(chunks.filter("last").select(
        page("record_id").alias("page_id"), "bytes_so_far", "digest_so_far", "header_digest", "record_type",
        page("refers_to").alias("refers_to")))
    sources = cut_lineage(records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("bytes_so_far").alias("source_bytes")))
    revisit = F.col("record_type") == "revisit"
    return records.join(sources, "refers_to", "left").select(
        "page_id", F.when(revisit, F.col("source_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("header_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and report on each page."""
    limit_batches(spark)
    path = output_dir(spark, "archives", uuid4().hex)
    write_archives(read_table(spark, folder, "pages"), path)
    return archive_report(read_chunks(spark, path))
