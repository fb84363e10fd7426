"""WARC archives of web pages with a two-level capture index.

Every task writes one archive, each record compressed by itself. The index has one line
per capture, sorted by the reversed-host form of its URL (``com,example)/path``). Its lines
lie in compressed blocks; a sparse directory names each block's first key. A lookup finds
the block by binary search in the directory and then reads only that block and the record.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.session import materialize

CAPTURES = (
    "url_key string, url string, page_id long, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, position long, length long"
)
FIELDS = [part.split()[0] for part in CAPTURES.split(", ")]
DIRECTORY = "shard int, block int, first_key string, last_key string, index_file string, position long, length long, archive_bytes long"
#: Archived bytes that one task reads back, if there are enough tasks for all cores.
TASK_BYTES = 64 << 20


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, scheme, ``www.``, port and fragment left out; empty for null."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    host = re.sub(r"^www\d*\.", "", host)
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower() if url else ""


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record: a response with the payload, or a revisit of ``refers_to`` without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", " ", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> dict:
    """Header fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Record-ID"])
    refers = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get("WARC-Refers-To", ""))
    return {
        "page_id": int(page[1]) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers[1]) if refers else None,
        "payload": payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; returns the captures.

    Of equal payloads of at least ``min_revisit_bytes`` bytes the one with the smallest page_id is a
    response and the others revisit it; shorter ones are all responses. Of repeated rows one
    counts as first. A null html is an empty payload. ``pages`` must give the same rows in the same
    order when read twice, as a stored table does.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min(F.struct("page_id", "row")).alias("first"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first.row") != F.col("row"), F.col("first.page_id")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        out, position = None, 0
        for batch in batches:
            captures = []
            for page, url, data, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system, path = _place(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                record = write_record(page, url, data, digest, refers)
                out.write(record)
                captures.append((url_key(url), url, page, "response" if refers is None else "revisit", refers, len(data), digest, name, position, len(record)))
                position += len(record)
            yield _batch(captures, CAPTURES)
        if out is not None:
            out.close()

    return materialize(rows.mapInArrow(write, CAPTURES))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    fields = [part.split() for part in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> DataFrame:
    """Write the captures, sorted by URL key, as compressed blocks; returns the block directory.

    Each shard of the sorted captures is one index file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/captures-{task.partitionId():05d}-{task.taskAttemptId()}.cdxj.gz"
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        blocks, position, out = [], 0, None
        while lines := [row for _, row in zip(range(block_lines), rows)]:
            if out is None:
                system, path = _place(name)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            data = packer.compress("".join(json.dumps(row, ensure_ascii=False) + "\n" for row in lines).encode()) + packer.flush()
            out.write(data)
            blocks.append((task.partitionId(), len(blocks), lines[0][0], lines[-1][0], name, position, len(data), sum(row[-1] for row in lines)))
            position += len(data)
        if out is not None:
            out.close()
        yield _batch(blocks, DIRECTORY)

    order = ["url_key", "page_id", "archive", "position"]
    return materialize(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, DIRECTORY))


class Files:
    """Range reads that keep the latest file open."""

    def __init__(self):
        self.name, self.file = None, None

    def read(self, name: str, position: int, length: int) -> bytes:
        if name != self.name:
            system, path = _place(name)
            self.name, self.file = name, system.open_input_file(path)
        self.file.seek(position)
        return self.file.read(length)


def read_block(files: Files, index_file: str, position: int, length: int) -> list[dict]:
    lines = zlib.decompress(files.read(index_file, position, length), 31).decode().split("\n")
    return [dict(zip(FIELDS, json.loads(line))) for line in lines if line]


def find_captures(directory: list[tuple], url: str) -> list[dict]:
    """All captures of ``url``; ``directory`` has (last_key, index_file, position, length) in key order."""
    key, files, found = url_key(url), Files(), []
    for block in range(bisect_left(directory, key, key=lambda b: b[0]), len(directory)):
        lines = read_block(files, *directory[block][1:])
        first = bisect_left(lines, key, key=lambda c: c["url_key"])
        found += [c for c in lines[first:] if c["url_key"] == key]
        if lines[-1]["url_key"] > key:
            break
    return found


def look_up(directory: DataFrame, urls: Iterable[str]) -> list[dict]:
    """Records (with payload) archived for a few URLs, in key order for each."""
    found: list[dict] = []
    shards = directory.groupBy("shard").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last"))
    for url in urls:
        key = url_key(url)
        near = directory.join(shards.where((F.col("first") <= key) & (F.col("last") >= key)).select("shard"), "shard", "left_semi")
        blocks = near.orderBy("shard", "block").select("last_key", "index_file", "position", "length").collect()
        files = Files()
        found += [read_record(files.read(c["archive"], c["position"], c["length"])) for c in find_captures([tuple(b) for b in blocks], url)]
    return found


def read_captures(directory: DataFrame) -> DataFrame:
    """Every archived record, reached through the index: one row per capture.

    Payload size and digest of a response are taken from the payload read, those of a revisit from its header.
    The blocks of the index are dealt over tasks by the archived bytes that they lead to.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, archives = Files(), Files()
        for batch in batches:
            for name, position, length in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for c in sorted(read_block(index, name, position, length), key=lambda c: (c["archive"], c["position"])):
                    r = read_record(archives.read(c["archive"], c["position"], c["length"]))
                    if r["record_type"] == "response":
                        r |= {"payload_bytes": len(r["payload"]), "payload_digest": hashlib.sha256(r["payload"]).hexdigest()}
                    rows.append((r["page_id"], r["url"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]))
                yield _batch(rows, schema)

    n_blocks, size = directory.agg(F.count("*"), F.coalesce(F.sum("archive_bytes"), F.lit(0))).first()
    tasks = max(-(-size // TASK_BYTES), directory.sparkSession.sparkContext.defaultParallelism)
    # A given number of partitions is kept, whereas adaptive execution merges those of so few small rows.
    return directory.select("index_file", "position", "length").repartition(max(1, min(n_blocks, tasks))).mapInArrow(read, schema)
