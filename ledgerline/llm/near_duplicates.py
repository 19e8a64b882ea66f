"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

1. Each document becomes the set of its five-word shingles. SuperMinHash gives every
   shingle a random permutation of the signature's slots and lets it compete for slot
   after slot, which makes the slots' errors cancel. A document stops as soon as no
   later rank can win a slot.
2. Documents with equal sets form one class, which is compared once. Bands of the
   signature select classes that may be similar; chains of shared bands give clusters.
3. Within a cluster, similarities are computed on the full sets, so that only real links
   remain. Large clusters are cut into blocks, and pairs of blocks go to different tasks.
4. Connected components over the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, find, union
from ledgerline.llm.membership import may_hold
from ledgerline.llm.storage import new_folder, stored
from ledgerline.llm.words import mix, shingle_sets, slices, split_words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SLOTS = 128
BAND_ROWS = 4
#: Shingles of a cluster that one task compares at once.
BLOCK_SHINGLES = 1_000_000
_CHUNK = 1 << 15


def signatures(value: np.ndarray, edges: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of each set ``value[edges[i]:edges[i + 1]]``, one row of slots per set.

    A slot holds the rank (upper 8 bits) and the random number of its winner.
    """
    count = len(edges) - 1
    won = np.full((count, slots), 0xFFFFFFFF, np.uint32)
    flat, owner = won.reshape(-1), np.repeat(np.arange(count), np.diff(edges))
    identity = np.arange(slots, dtype=np.uint8)
    for at in range(0, len(value), _CHUNK):
        shingle, text = value[at : at + _CHUNK], owner[at : at + _CHUNK]
        low, high = text[0], text[-1] + 1
        order = np.tile(identity, (len(shingle), 1))
        row = np.arange(len(shingle))
        for rank in range(slots):
            open_ = (won[low:high].max(axis=1) >> 24) >= rank if rank else None
            if open_ is not None:
                row = row[open_[text[row] - low]]
                if not len(row):
                    break
            draw = mix(shingle[row] + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            other = rank + (((draw >> np.uint64(32)) * np.uint64(slots - rank)) >> np.uint64(32)).astype(np.int64)
            slot = order[row, other]
            order[row, other] = order[row, rank]
            drawn = np.uint32(rank << 24) | (draw & np.uint64(0xFFFFFF)).astype(np.uint32)
            np.minimum.at(flat, text[row] * slots + slot, drawn)
    return won


def band_keys(won: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash for every band of ``rows`` slots; equal bands at other places differ."""
    bands = won.reshape(len(won), -1, rows).astype(np.uint64)
    key = np.zeros(bands.shape[:2], np.uint64) + np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
    for k in range(rows):
        key = mix(key * np.uint64(0xD1342543DE82EF95) + bands[:, :, k])
    return key


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            value, edges = shingle_sets(split_words(part.column("text")), SHINGLE_WORDS)
            size = np.diff(edges)
            sums = [np.append(np.cumsum(mix(value ^ np.uint64(salt))), np.uint64(0)) for salt in (1, 2)]
            digest = [(s[edges[1:] - 1] - s[edges[:-1] - 1]).view(np.int64) for s in sums]
            keys = band_keys(signatures(value, edges)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(size), pa.array(digest[0]), pa.array(digest[1]), bands],
                ["doc_id", "text_hash", "n_shingles", "digest_a", "digest_b", "bands"],
            )


def links_within(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar sets connect.

    The first set is compared with all others. Each set that is not yet in its group is
    then compared with all others too, so a link is left out only if both its sets are in
    the first one's group. Comparing one set with all others reads only the lists of sets
    that hold its members.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    every, member = np.unique(np.concatenate(sets), return_inverse=True)
    by_member = owner[np.argsort(member, kind="stable")]
    start = np.append(0, np.cumsum(np.bincount(member, minlength=len(every))))
    own = np.append(0, np.cumsum(size))
    parent: dict[int, int] = {}
    links = []
    for x in range(len(sets)):
        if x and find(parent, x) == find(parent, 0):
            continue
        mine = member[own[x] : own[x + 1]]
        length = start[mine + 1] - start[mine]
        place = np.repeat(start[mine] - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        common = np.bincount(by_member[place], minlength=len(sets))
        for y in np.flatnonzero(100 * common >= percent * (size + size[x] - common)).tolist():
            if y != x and union(parent, x, y):
                links.append((x, y))
    return links


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of one cell of a cluster, judged on their full sets."""
    table = table.sort_by("node").combine_chunks()
    sets = []
    for batch in table.to_batches():
        for part in slices(batch):
            value, edges = shingle_sets(split_words(part.column("text")), SHINGLE_WORDS)
            sets += [value[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    links = np.array(links_within(sets, percent), np.int64).reshape(-1, 2)
    ids = table.column("node").to_numpy()
    return pa.table({"a": pa.array(ids[links[:, 0]], pa.int64()), "b": pa.array(ids[links[:, 1]], pa.int64())})


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """Clusters of classes (``node``, ``bands``) that chains of equal bands connect: ``node``, ``component``.

    In each bucket of equal bands the members are tied to its smallest one only, so a
    bucket of any size gives fewer links than it has members.
    """
    keyed = classes.select("node", F.explode("bands").alias("band"))
    heads = keyed.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    return connected_components(keyed.join(heads, "band").where("node != head").select("node", "head").distinct())


def near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose five-word shingle sets are similar.

    Two documents are linked if 100 * |intersection| >= ``percent`` * |union|. One row per
    input row comes back: ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (whether that is its own).

    A text of fewer than five words counts as one shingle. Null, empty and blank texts have
    none and stay alone. Rows that repeat a ``doc_id`` are handled like different documents
    and get equal results if their texts are equal. A row without ``doc_id`` links nothing;
    it is kept with a null ``component_id``. Other columns are ignored. Two sets with
    similarity 0.75 miss each other in all 32 bands with a probability of 5 in a million,
    and then only if no third document connects them.
    """
    folder = new_folder(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    signed = stored(
        texts.mapInArrow(_sign, "doc_id long, text_hash long, n_shingles long, digest_a long, digest_b long, bands array<long>"),
        f"{folder}/signatures",
    )
    same_set = ["n_shingles", "digest_a", "digest_b"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    # The first text of a class stands for it. Ids may repeat, so each class gets a number of its own.
    first = F.min_by(F.struct("doc_id", "text_hash", "bands"), F.struct("doc_id", "text_hash")).alias("first")
    classes = usable.groupBy(same_set).agg(first).select(*same_set, "first.*").withColumn("node", F.monotonically_increasing_id())
    classes = stored(classes, f"{folder}/classes")
    clusters = candidate_clusters(classes)
    sized = clusters.join(classes.select("node", "n_shingles", "doc_id", "text_hash"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        sized.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "text_hash", "node", "component", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"))
    )
    members = stored(members, f"{folder}/members")
    several = texts.where(may_hold(members.select("doc_id"))(F.col("doc_id")))
    cells = several.join(members.hint("shuffle_hash"), ["doc_id", "text_hash"]).dropDuplicates(["node", "row", "col"])
    links = cells.groupBy("component", "row", "col").applyInArrow(lambda cell: _verify(cell, percent), "a long, b long")
    groups = stored(connected_components(links).join(classes.select("node", "doc_id"), "node"), f"{folder}/groups")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = groups.join(smallest, "component").select("node", "component_id")
    labelled = classes.join(grouped, "node", "left").select(*same_set, F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands", "text_hash")
        .join(labelled, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
