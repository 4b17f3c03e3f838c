"""Near-duplicate texts by SimHash fingerprints, with pigeonring filtering.

A fingerprint's 64 bits form a ring of one more segment than bits may differ.
If two fingerprints are close enough, then from some segment on every chain of
consecutive segments differs by no more than its share of the allowed bits: the
first not at all, the first two by one bit at most, and so on. So candidates
agree in a whole segment and one half of the next, which makes the bucket key;
longer chains prune them before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.components import connected
from stayscope.llm.shared import byte_texts, free_name, map_batches, small_batches, stored
from stayscope.sources.tables import read_table

SHINGLE_WORDS, DISTANCE, SEED = 4, 4, 42
CHUNK_BYTES = 4_000_000
#: Fingerprints of one bucket that a task compares at once; larger buckets are split into blocks.
BLOCK = 8192


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if over half of the shingles' hashes have it; no words give 0."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][:max(1, len(tokens) - words + 1)].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[min(words, len(tokens)) - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` but its text, with its fingerprint as a signed long."""
    names = [name for name in docs.columns if name not in ("text", "fingerprint")]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            found = np.array([fingerprint(t, words) for t in byte_texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(found.view(np.int64))],
                                             [*names, "fingerprint"])

    fields = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)
    return map_batches(docs.select(*names, "text"), hashed, f"{fields}fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: one more than the distance."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bucket_keys(value: Column, distance: int) -> Column:
    """The buckets of a fingerprint: each segment with each half of the next one."""
    ring, keys = segments(distance), []
    for i, (at, width) in enumerate(ring):
        following, length = ring[(i + 1) % len(ring)]
        for half, (low, size) in enumerate(((0, length // 2), (length // 2, length - length // 2))):
            whole = F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1))
            part = F.shiftrightunsigned(value, following + low).bitwiseAND(F.lit((1 << size) - 1))
            keys.append(F.struct(F.lit(2 * i + half).alias("ring"), whole.alias("whole"), part.alias("part")))
    return F.array(*keys)


def _linked(a: np.ndarray, b: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs differ by few enough bits, along the chain from each pair's first segment."""
    ring = segments(distance)
    difference = (a ^ b).view(np.uint64)
    rows = np.arange(len(a))
    low = np.array([r[0] for r in ring], np.uint64)
    mask = np.array([(1 << r[1]) - 1 for r in ring], np.uint64)
    so_far = np.zeros(len(a), np.int64)
    for length in range(1, len(ring) + 1):
        at = (start[rows] + length - 1) % len(ring)
        so_far = so_far + np.bitwise_count((difference[rows] >> low[at]) & mask[at])
        kept = so_far <= length * distance // len(ring)
        rows, so_far = rows[kept], so_far[kept]
    return rows


def _forest(bucket: np.ndarray, start: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """Rows linked within sorted buckets, as each row's root: one link a row, not all pairs."""
    parent = np.arange(len(value))

    def root(row: int) -> int:
        while parent[row] != row:
            parent[row] = parent[parent[row]]
            row = parent[row]
        return row

    first, step = np.arange(len(value)), 1
    while True:
        first = first[first + step < len(value)]
        first = first[bucket[first] == bucket[first + step]]
        if not len(first):
            return parent
        open_rows = first[parent[first] != parent[first + step]]
        for row in open_rows[_linked(value[open_rows], value[open_rows + step], start[open_rows], distance)].tolist():
            a, b = root(row), root(row + step)
            parent[max(a, b)] = min(a, b)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        step += 1


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that join all fingerprints within the distance, through others where they can.

    ``prints``: distinct fingerprints. Buckets with more than ``BLOCK`` members
    are split into blocks, and every two blocks meet in a task.
    """
    members = prints.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), distance)).alias("key"))
    shared = members.groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = (members.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("fingerprint", F.col("key.ring").alias("ring"),
                   F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(bucket: np.ndarray, ring: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            parent = _forest(bucket, ring // 2, value, distance)
            child = np.flatnonzero(parent != np.arange(len(value)))
            return pa.RecordBatch.from_arrays([pa.array(value[child]), pa.array(value[parent[child]])], ["a", "b"])

        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            new = [batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "ring", "fingerprint")]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last may go on
            if whole:
                yield edges(*(column[:whole] for column in held))
                held = [column[whole:] for column in held]
        yield edges(*held)

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(met.repartition(tasks, "bucket").sortWithinPartitions("bucket"), compared, "a long, b long")


def grouped(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Every row but its text, with its fingerprint, its group's root and component_id.

    The root is a fingerprint; component_id is the group's smallest doc_id,
    null if none of its rows has one.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(links(prints.select("fingerprint"), distance))
    named = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id reachable over close fingerprints.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows stay rows of their own.
    """
    return grouped(docs.select("doc_id", "text"), words, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stand for their groups: one of each, with the smallest doc_id."""
    keys = {free_name(docs, "row_a"): F.xxhash64("doc_id", "text"), free_name(docs, "row_b"): F.xxhash64("text", "doc_id")}
    groups = grouped(docs.select("doc_id", "text", *(key.alias(name) for name, key in keys.items())), words, distance)
    best = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)).alias("best"))
    # Rows equal in id and text share their keys; the last step leaves one of them.
    return (docs.withColumns(keys).join(best.select(*(f"best.{name}" for name in keys)), list(keys))
            .dropDuplicates(list(keys)).drop(*keys))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits apart at most."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
