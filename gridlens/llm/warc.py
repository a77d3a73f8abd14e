"""Web archives as seekable Zstandard bundles, with repeated payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import batch_of, open_file, qualified, stored, write_file

#: Zstandard's seekable format: a skippable frame with the sizes of all frames, and a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    name = record_id.strip("<>").rpartition(":")[2]
    return None if name == "none" else int(name)


def _line(text: str) -> str:
    """Text that cannot end a header line."""
    return " ".join(text.split())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or a revisit without payload when ``refers_to`` names the record that has it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
        ("WARC-Target-URI", _line(url or "about:blank")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The final skippable frame for frames of the given compressed and original sizes."""
    body = b"".join(ENTRY.pack(*sizes) for sizes in frames) + FOOTER.pack(len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class Bundle:
    """Reads single frames of a seekable bundle."""

    def __init__(self, folder: str, name: str):
        self.data = open_file(folder, name)
        size = self.data.size()
        self.data.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(self.data.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.data.seek(size - FOOTER.size - ENTRY.size * count)
        self.sizes = list(ENTRY.iter_unpack(self.data.read(ENTRY.size * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        self.data.seek(self.starts[number])
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.data.read(packed), max_output_size=size)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to bundles below ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is stored and the others revisit it (rows that share that
    page_id are all stored).  Null payloads are empty.  Rows without a page_id
    are stored in full.  Returns the index: ``page_id``, ``file``, ``frame``,
    and ``start`` and ``length`` within the frame.
    """
    folder = qualified(pages.sparkSession, folder)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1("html").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeats = digests.join(firsts, "digest").where("page_id <> refers_to").select(F.col("page_id"), F.col("digest"), "refers_to").distinct()
    placed = pages.withColumn("digest", F.sha1("html")).join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        done: list[list] = []
        rows: list[list] = []

        def bundle() -> Iterator[bytes]:
            """Frames of one bundle and its seek table; notes in ``rows`` where each record lies."""
            frames, frame, total = [], bytearray(), 0
            for page_id, url, html, refers_to in records:
                data = record(page_id, url, html.encode(), refers_to)
                rows.append([page_id, None, len(frames), len(frame), len(data)])
                frame += data
                if len(frame) >= frame_bytes:
                    packed = packer.compress(bytes(frame))
                    frames.append((len(packed), len(frame)))
                    total += len(packed)
                    frame = bytearray()
                    yield packed
                    if total >= bundle_bytes:
                        break
            if frame:
                packed = packer.compress(bytes(frame))
                frames.append((len(packed), len(frame)))
                yield packed
            yield seek_table(frames)

        records = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while True:
            first = next(records, None)
            if first is None:
                break
            records = _chain(first, records)
            rows = []
            name, _ = write_file(folder, ".warc.zst", bundle())
            done = [[row[i] if i != 1 else name for row in rows] for i in range(5)]
            yield batch_of(INDEX, done)

    return stored(placed.mapInArrow(run, "page_id long, file string, frame int, start long, length long"), "archive-index")


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Records at the places an index lists: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (both of the full payload, also for revisits) and ``html`` (null for revisits)."""
    folder = qualified(index.sparkSession, folder)
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, bundle, frame = None, None, b""
        for batch in batches:
            out = []
            for name, number, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "start", "length")), strict=True):
                if at is None or at[0] != name:
                    bundle = Bundle(folder, name)
                if at != (name, number):
                    frame, at = bundle.frame(number), (name, number)
                warc, http, payload = parse(frame[start : start + length])
                revisit = warc["WARC-Type"] == "revisit"
                out.append((
                    _page_id(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], _page_id(warc["WARC-Refers-To"]) if revisit else None,
                    int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else payload.decode(),
                ))
            yield batch_of(schema, list(zip(*out, strict=True)) if out else [[] for _ in schema])

    files = index.select("file").distinct().count()
    ordered = index.repartition(max(files, 1), "file").sortWithinPartitions("file", "frame", "start")
    return ordered.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")
