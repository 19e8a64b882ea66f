"""Exact duplicates through an extendible-hash index kept in shared files.

The directory of the index maps the first bits of a text's hash to a bucket. It starts
with one bucket; while a bucket is too large it is split in two, and the directory doubles
when the split needs one more bit. Each bucket belongs to one owner task. The owner chains
texts whose hashes collide, compares their bytes, and writes one entry per distinct text.
Copies that meet in a task are merged before they are sent to the owner, so a text with
very many copies costs its bucket only one row per batch of input.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import slices

#: Bytes of text that a bucket may hold before it is split. Very large inputs get larger
#: buckets, so that there are never more than about 2**MOST_BITS and the directory stays small.
BUCKET_BYTES, MOST_BITS = 4 << 20, 17
#: Bits by which the counted hash ranges are finer than buckets of even size.
SPARE_BITS = 4

ENTRY = "bucket long, hash long, text string, text_sha256 string, keep_id long, copies long"


def build_directory(prefixes: np.ndarray, sizes: np.ndarray, bits: int, most: int) -> np.ndarray:
    """Bucket of every hash prefix, built by splitting buckets of more than ``most`` bytes.

    ``sizes`` has the bytes of each of the ``prefixes``, which have ``bits`` bits. The result has 2**depth entries,
    where depth is the number of leading hash bits that the directory looks at.
    """
    weight = np.zeros(1 << bits, np.int64)
    weight[prefixes] = sizes
    total = np.append(0, np.cumsum(weight))
    depth, directory, local = 0, np.zeros(1, np.int64), [0]
    todo = [(0, 0, 1 << bits)]
    while todo:
        bucket, low, high = todo.pop()
        if total[high] - total[low] <= most or high - low == 1:
            continue
        if local[bucket] == depth:
            depth, directory = depth + 1, np.repeat(directory, 2)
        middle = (low + high) // 2
        new = len(local)
        local[bucket] += 1
        local.append(local[bucket])
        directory[middle >> (bits - depth) : high >> (bits - depth)] = new
        todo += [(bucket, low, middle), (new, middle, high)]
    return directory


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = pc.binary_length(part.column("text")), [x.as_buffer() for x in pc.cast(pc.ascii_lower(part.column("text")), pa.binary())]
            hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in texts[1]], np.uint64).view(np.int64)
            digests = [hashlib.sha256(x).hexdigest() for x in texts[1]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(hashes), pa.array(digests, pa.string()), texts[0].cast(pa.int64())],
                ["doc_id", "hash", "text_sha256", "size"],
            )


def _entries(directory: np.ndarray, depth: int):
    """One row per distinct text of each batch, addressed to its bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            texts = pc.ascii_lower(batch.column("text"))
            for place, (text, number) in enumerate(zip(texts, batch.column("doc_id").to_pylist(), strict=True)):
                entry = found.setdefault(hashlib.sha256(text.as_buffer()).digest(), [place, None, 0])
                entry[1] = number if entry[1] is None else max(entry[1], number if number is not None else entry[1])
                entry[2] += 1
            places = pa.array([x[0] for x in found.values()], pa.int64())
            chosen = texts.take(places)
            hashes = np.array([xxhash.xxh3_64_intdigest(x.as_buffer()) for x in chosen], np.uint64)
            buckets = directory[(hashes >> np.uint64(64 - depth)).astype(np.int64)] if depth else np.zeros(len(hashes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets),
                    pa.array(hashes.view(np.int64)),
                    chosen,
                    pa.array([x.hex() for x in found], pa.string()),
                    pa.array([x[1] for x in found.values()], pa.int64()),
                    pa.array([x[2] for x in found.values()], pa.int64()),
                ],
                ["bucket", "hash", "text", "text_sha256", "keep_id", "copies"],
            )

    return run


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted entries of a task's buckets: texts with one hash form a chain, and
    equal bytes within the chain are one entry."""
    names, chain, at = [x.split()[0] for x in ENTRY.split(", ")], defaultdict(list), None

    def merged() -> Iterator[list]:
        for rows in chain.values():
            ids = [r[4] for r in rows if r[4] is not None]
            yield [*rows[0][:4], max(ids, default=None), sum(r[5] for r in rows)]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for part in slices(batch):
            done = []
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if row[:2] != at:
                    done += merged()
                    chain.clear()
                    at = row[:2]
                chain[row[2]].append(row)
                if len(chain[row[2]]) > 1000:
                    rows = chain[row[2]]
                    chain[row[2]] = [(*rows[0][:4], max((r[4] for r in rows if r[4] is not None), default=None), sum(r[5] for r in rows))]
            if done:
                yield batch_of(done)
    if chain:
        yield batch_of(list(merged()))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Find texts that are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest ``doc_id`` with the same
    text), ``group_size`` (rows with that text), ``kept`` (whether this row stays) and
    ``text_sha256`` (of the lower-cased text in UTF-8). Null texts count as empty, and empty
    texts equal each other. A row without ``doc_id`` counts in its group but stays only if
    no row of the group has one. Rows that repeat the kept ``doc_id`` all stay. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "exact-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_describe, "doc_id long, hash long, text_sha256 string, size long"), f"{folder}/rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = max(BUCKET_BYTES, total >> MOST_BITS)
    bits = int(total // most).bit_length() + SPARE_BITS
    prefix = F.shiftrightunsigned("hash", 64 - bits)
    distinct = rows.groupBy("hash", "text_sha256").agg(F.first("size").alias("size"))
    sizes = distinct.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size")).toArrow()
    directory = build_directory(sizes.column("prefix").to_numpy(), sizes.column("size").to_numpy(), bits, most)
    entries = texts.mapInArrow(_entries(directory, len(directory).bit_length() - 1), ENTRY)
    owners = int(directory.max()) + 1
    sent = entries.repartition(min(owners, 10_000 + (total >> 30)), "bucket").sortWithinPartitions("bucket", "hash")
    index = stored(sent.mapInArrow(_own, ENTRY), f"{folder}/index").select("text_sha256", "keep_id", F.col("copies").alias("group_size"))
    return rows.join(index, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
