"""Web pages as WARC archives whose records are compressed one by one with a shared dictionary.

An archive begins with a skippable Zstandard frame that holds the dictionary, built from the first
records of the archive. Each record follows as a frame of its own, so it can be read alone given
its offset. Pages whose payload occurs earlier become revisit records without a payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from encore.llm.tables import materialise, per_batch

#: First four bytes of the skippable frame with the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is built from, and size at which the next archive begins.
SAMPLE_BYTES, ARCHIVE_BYTES = 4 << 20, 256 << 20
LEVEL = 3


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path there of a path or URI; Spark writes ``file:/a`` for ``file:///a``."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, when: str) -> bytes:
    """A response record, or a revisit record if it refers to another page."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": when,
               "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
               "WARC-Payload-Digest": f"sha1:{digest}",
               "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
               if revisit else None,
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


@dataclass
class ArchiveWriter:
    """Writes records into numbered archives of one folder; names are new for each attempt."""
    folder: str
    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    waiting: list[bytes] = field(default_factory=list)
    waiting_bytes: int = 0
    archives: list[tuple[str, int]] = field(default_factory=list)
    sink: io.IOBase | None = None
    written: int = 0

    def add(self, record: bytes) -> None:
        if self.sink is None:
            self.waiting.append(record)
            self.waiting_bytes += len(record)
            if self.waiting_bytes >= SAMPLE_BYTES:
                self._open()
        else:
            self._write(record)

    def _open(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few records to learn from: they are the dictionary themselves
            dictionary = zstandard.ZstdCompressionDict(b"".join(self.waiting)[-DICTIONARY_BYTES:],
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        path = f"{self.folder}/{self.name}-{len(self.archives):05d}.warc.zst"
        store, inner = _located(path)
        self.sink, self.written = store.open_output_stream(inner, compression=None), 0
        self.archives.append((path, 0))
        packed = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
        self.sink.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        records, self.waiting, self.waiting_bytes = self.waiting, [], 0
        for record in records:
            self._write(record)

    def _write(self, record: bytes) -> None:
        frame = self.compressor.compress(record)
        self.sink.write(frame)
        self.written += len(frame)
        self.archives[-1] = (self.archives[-1][0], self.archives[-1][1] + 1)
        if self.written >= ARCHIVE_BYTES:
            self.close()

    def close(self) -> None:
        if self.waiting:
            self._open()
        if self.sink is not None:
            self.sink.close()
            self.sink = None


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record."""
    store, inner = _located(path)
    with store.open_input_file(inner) as source:
        magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
        dictionary = None
        if magic == DICTIONARY_MAGIC:
            dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(source.read(size)))
        else:
            source.seek(0)
        codec, chunk = zstandard.ZstdDecompressor(dict_data=dictionary), b""
        while chunk := chunk or source.read(1 << 16):
            frame, parts = codec.decompressobj(), []
            while True:
                parts.append(frame.decompress(chunk))
                if frame.eof:
                    break
                if not (chunk := source.read(1 << 16)):
                    raise EOFError(f"{path} ends inside a record")
            chunk = frame.unused_data
            head, body = b"".join(parts).split(b"\r\n\r\n", 1)
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, body[:int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page below ``folder``; return the archives with their record counts.

    ``folder`` is a path or URI that every executor can write to. Of pages with equal payloads of
    at least ``least_revisit_bytes`` that with the smallest id is the response, others revisit it;
    rows that repeat this id are responses too. A null page is an empty payload; a null id has a
    record without number and is a response only if no page with an id has its payload. The
    returned table lists only archives of tasks that ended well; others are to be ignored.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    copied = materialise(rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
                         .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
                         .select("digest", "first"), "copied")
    when = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder.rstrip("/"))
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "html", "digest", "first"))):
                page_id, url, text, digest, first = (x.as_py() for x in row)
                writer.add(warc_record(page_id, url, text.encode(), base64.b32encode(digest).decode(),
                                       first if first != page_id else None, when))
        writer.close()
        if writer.archives:
            paths, counts = zip(*writer.archives)
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(counts, pa.int64())], ["archive", "records"])

    store, inner = _located(folder)
    store.create_dir(inner)
    joined = rows.join(copied, "digest", "left").select("id", "url", "html", "digest", "first")
    return materialise(joined.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``. A revisit has its full payload's size."""
    page = re.compile(r"<urn:page:(-?\d+)>")

    def number(value: str) -> int | None:
        found = page.fullmatch(value)
        return int(found[1]) if found else None

    def read(batch: pa.RecordBatch) -> pa.Table:
        rows = []
        for path in batch.column("archive").to_pylist():
            for headers, body in read_archive(path):
                http = body[:body.index(b"\r\n\r\n")].decode()
                rows.append({"page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                             "payload_bytes": int(re.search(r"Content-Length: (\d+)", http)[1]),
                             "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                             "record_type": headers["WARC-Type"],
                             "refers_to": number(headers.get("WARC-Refers-To", ""))})
        return pa.Table.from_pylist(rows, pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    spread = archives.repartition(max(1, archives.count())).select("archive")
    return per_batch(spread, read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")
