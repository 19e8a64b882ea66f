"""Web captures in WARC files, with a two-level index.

Pages are written as compressed WARC records; a page whose payload equals that of another
becomes a short revisit record that refers to it. The index has one line per capture,
sorted by the URL with its host reversed, so that a site's pages stand together. Lines are
compressed in blocks. A sparse directory holds the first key and the place of each block.

A look-up finds the block by binary search in the directory, reads that range of the index
file, finds the line, and reads the record's range of the archive. Keys are divided into
shards of bounded size, and each shard's look-ups are one task's work.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import slices

#: Index lines per compressed block, and captures per shard of the index.
BLOCK_LINES = 500
SHARD_CAPTURES = 20_000

_URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::(\d+))?([^#]*)", re.IGNORECASE)
FOUND = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """URL with the parts of its host reversed, without scheme, user, usual port and fragment:
    ``http://www.example.com/a?b#c`` gives ``com,example,www)/a?b``."""
    host, port, path = _URL.match((url or "").strip().replace("\n", "%0A").replace("\r", "%0D").replace(" ", "%20")).groups()
    port = f":{port}" if port and port not in ("80", "443") else ""
    return ",".join(reversed(host.lower().split("."))) + port + ")" + (path or "/")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _capture_key(url: str | None, page_id: int | None, digest: str) -> str:
    return f"{url_key(url)} {'-' if page_id is None else page_id} {digest}"


def _create(folder: str, name: str):
    """New file that no other attempt of the task writes, and its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}.gz"
    return store.open_output_stream(f"{path}/{name}", compression=None), name


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:capture:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:capture:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record written by ``archive``, and its payload (none for revisits)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[13:-1]) else None
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if response else None,
    }


def archive(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages as WARC files below ``folder``; returns where each capture lies.

    Of pages with equal payloads the one with the largest ``page_id`` is written in full.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [payload_digest(x.as_buffer()) for x in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("html_hash"), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "html_hash", "digest"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset = None, 0
        for batch in batches:
            for part in slices(batch, "html"):
                if stream is None:
                    stream, name = _create(f"{folder}/archives", "pages.warc")
                places = []
                for page_id, url, html, first in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "first_id")), strict=True):
                    payload = html.encode()
                    digest = payload_digest(payload)
                    record = gzip.compress(_record(page_id, url, payload, digest, None if first == page_id else first, date), 6, mtime=0)
                    stream.write(record)
                    places.append((_capture_key(url, page_id, digest), name, offset, len(record)))
                    offset += len(record)
                columns = [pa.array(c, k) for c, k in zip(zip(*places, strict=True), (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    texts = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # An id that repeats with other contents is another page, so the contents belong to the key.
    texts = texts.withColumn("html_hash", F.xxhash64("html"))
    digests = stored(texts.mapInArrow(describe, "page_id long, html_hash long, digest string"), f"{folder}/digests")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(repeated, "digest").where("page_id != first_id").select("page_id", "html_hash", "first_id").distinct()
    planned = texts.join(revisits, ["page_id", "html_hash"], "left").withColumn("first_id", F.coalesce("first_id", "page_id"))
    return stored(planned.mapInArrow(write, "key string, file string, offset long, length long"), f"{folder}/places")


def build_index(places: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index in compressed blocks; returns the directory, one row per block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset, lines, blocks = None, 0, [], []

        def flush() -> None:
            nonlocal offset, lines
            block = gzip.compress("\n".join(f"{key} {json.dumps(place)}" for key, place in lines).encode(), 6, mtime=0)
            stream.write(block)
            blocks.append((name, lines[0][0], offset, len(block)))
            offset, lines = offset + len(block), []

        for batch in batches:
            for key, *place in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length")), strict=True):
                if stream is None:
                    stream, name = _create(f"{folder}/index", "captures.cdx")
                lines.append((key, place))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if stream is not None:
            stream.close()
            columns = [pa.array(c, k) for c, k in zip(zip(*blocks, strict=True), (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "first_key", "offset", "length"])

    shards = places.count() // SHARD_CAPTURES + 1
    ordered = places.repartitionByRange(shards, "key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(write, "shard string, first_key string, offset long, length long"), f"{folder}/directory")


def look_up(keys: DataFrame, directory: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the captures with the given keys (column ``key``) back from the archives."""
    # One row per shard, so this list grows with the number of tasks, not of captures.
    first = sorted((r.first_key, r.shard) for r in directory.groupBy("shard").agg(F.min("first_key").alias("first_key")).collect())
    starts, names = [k for k, _ in first], [n for _, n in first]

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [names[max(0, bisect_right(starts, k) - 1)] for k in batch.column("key").to_pylist()] if names else []
            if shards:
                yield batch.append_column("shard", pa.array(shards, pa.string()))

    def read(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        store, path = fs.FileSystem.from_uri(folder)
        blocks = blocks.sort_by("first_key").to_pylist()
        begins, found, at, places = [b["first_key"] for b in blocks], [], None, {}
        files: dict[str, pa.NativeFile] = {}
        names = wanted.column("key").to_pylist() if blocks else []
        index = store.open_input_file(f"{path}/index/{blocks[0]['shard']}") if names else None
        for key in sorted(names):
            number = max(0, bisect_right(begins, key) - 1)
            if number != at:
                at, block = number, blocks[number]
                lines = gzip.decompress(index.read_at(block["length"], block["offset"])).decode().split("\n")
                places = {k: json.loads(v) for k, v in (line.rsplit(" [", 1)[0:1] + ["[" + line.rsplit(" [", 1)[1]] for line in lines)}
            if key in places:
                name, offset, length = places[key]
                if name not in files:
                    if len(files) > 100:
                        files.popitem()[1].close()
                    files[name] = store.open_input_file(f"{path}/archives/{name}")
                record = parse_record(gzip.decompress(files[name].read_at(length, offset)))
                found.append(record if with_payload else record | {"payload": None})
        for file in [*files.values(), *([index] if index else [])]:
            file.close()
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        return pa.Table.from_pylist(found, pa.schema([(n, kinds[k]) for n, k in map(str.split, FOUND.split(", "))]))

    wanted = keys.select("key").mapInArrow(address, "key string, shard string")
    return wanted.groupBy("shard").cogroup(directory.groupBy("shard")).applyInArrow(lambda a, b: read(a, b), FOUND)


def archive_and_read(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Archive and index all pages, then look every one of them up.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html counts as empty, a null URL as
    an empty one, and other columns are ignored. One row per page comes back: ``page_id``,
    ``url``, ``record_type`` (response or revisit), ``refers_to`` (the ``page_id`` of the
    response, for revisits), ``payload_bytes``, ``payload_digest`` (SHA-1 in base32) and
    ``payload`` (for responses). Pages without ``page_id`` are always responses, and pages that
    share one are told apart by their contents.
    """
    folder = new_folder(pages.sparkSession, "captures")
    places = archive(pages, folder)
    return look_up(places, build_index(places, folder), folder, with_payload)
