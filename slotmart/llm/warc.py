"""Web pages in seekable WARC archives compressed with Zstandard.

Records are grouped into frames that decompress on their own; a skippable frame
at the end of each file lists the sizes of all frames (the seekable format's
seek table). An index table maps every record to its file, frame and offset
inside the frame, so one record is read by fetching one frame.

A payload that several records share is stored once, by the record with the
largest page id; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.session import send_package
from slotmart.sources.store import new_run_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, file string, frame_start long, frame_bytes long, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.insert(3, "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record, as in RECORD."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x) if (x := x.removeprefix("<urn:page:").removesuffix(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"payload of record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame, their number, flags and magic number."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """Sizes of all frames of an archive, from its end."""
    n, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable archive")
    return list(struct.iter_unpack("<II", data[-9 - 8 * n : -9]))


def write_archives(pages: DataFrame, out: str | None = None, frame_bytes: int = 1 << 20, file_bytes: int = 1 << 30, min_revisit: int = 0) -> DataFrame:
    """Write all pages (page_id, url, html) and return the index of their records.

    Payloads are the UTF-8 html, NULL as empty. Among equal payloads of at least
    ``min_revisit`` bytes the record with the largest page_id is the response.
    Rows that repeat its page_id and payload are responses too, and a group
    without any page_id has responses only. Other columns are ignored.

    Files go to ``out`` or the session's checkpoint folder. Their names are new
    in every attempt of a task, and the index, which Spark commits, names only
    those of attempts that succeeded; lost executors leave nothing that is read.
    """
    spark = pages.sparkSession
    send_package(spark)
    folder = new_run_folder(spark, "warc", out)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    shared = (
        pages.select("page_id", F.unhex(F.sha1(html.cast("binary"))).alias("digest"), F.octet_length(html).alias("size"))
        .where(F.col("size") >= min_revisit)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", "response")
    files, root = _open(folder)
    files.create_dir(root, recursive=True)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True)
        sink = name = None
        sizes: list[tuple[int, int]] = []
        frame, members, at = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sink, name, at
            if not frame:
                return
            if sink is None:
                name, at = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                sink = files.open_output_stream(f"{root}/{name.rpartition('/')[2]}", compression=None)
            plain = b"".join(frame)
            packed = pack.compress(plain)
            sink.write(packed)
            sizes.append((len(packed), len(plain)))
            ids, offsets, lengths = zip(*members, strict=True)
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * n), *(pa.array(x, pa.int64()) for x in ([at] * n, [len(packed)] * n, offsets, lengths))],
                names=["page_id", "file", "frame_start", "frame_bytes", "offset", "length"],
            )
            at += len(packed)
            frame.clear()
            members.clear()

        def close() -> None:
            nonlocal sink
            if sink is not None:
                sink.write(seek_table(sizes))
                sink.close()
                sink = None
                sizes.clear()

        filled = 0
        for batch in batches:
            for page_id, url, text, response in zip(*(c for c in batch.columns), strict=True):
                page_id, response = page_id.as_py(), response.as_py()
                data = record(page_id, url.as_py(), text.as_py().encode(), response, response is not None and response != page_id)
                members.append((page_id, filled, len(data)))
                frame.append(data)
                filled += len(data)
                if filled >= frame_bytes:
                    yield from flush()
                    filled = 0
                    if at >= file_bytes:
                        close()
        yield from flush()
        close()

    index = f"{folder}/index"
    rows.mapInArrow(task, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, one frame at a time.

    ``index`` may be any part of a written index. Without ``payloads`` that
    column is NULL; lengths and digests still come from the stored bytes.
    """
    send_package(index.sparkSession)
    frames = index.groupBy("file", "frame_start", "frame_bytes").agg(F.collect_list(F.struct("offset", "length")).alias("spans"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, schema, opened, source = zstandard.ZstdDecompressor(), None, None, None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    if source:
                        source.close()
                    files, path = _open(row["file"])
                    source, opened = files.open_input_file(path), row["file"]
                plain = unpack.decompress(source.read_at(row["frame_bytes"], row["frame_start"]))
                found = [parse(plain[s["offset"] : s["offset"] + s["length"]]) for s in row["spans"]]
                if not payloads:
                    for x in found:
                        x["payload"] = None
                yield pa.RecordBatch.from_pylist(found, schema)
        if source:
            source.close()

    return frames.mapInArrow(task, RECORD)
