"""Removal of repeated passages of lines, found by winnowing.

A window is the shortest run of lines, from any line on, that holds a set number
of words. The line with the smallest hash in a window is its fingerprint. Equal
passages of at least that many words share a window, so they are sure to share
a fingerprint, and only fingerprints are looked up. Where one stands at an
earlier place too, the match is extended line by line to both sides, as far as
the lines around it stood earlier as well. Matches with enough words are deleted.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.shared import free_name, map_batches, small_batches, stored, with_fields
from stayscope.sources.tables import read_table

#: Repeated passages with fewer words stay.
PASSAGE_WORDS = 50
CHUNK_BYTES = 4_000_000
#: Parts that the places of each fingerprint are dealt into, as one line may stand in a large share of all texts.
PARTS = 8
#: Base of the polynomial that makes one hash of the hashes of several lines.
BASE = 0x9E3779B97F4A7C15


def fingerprint_places(hashes: list[int], ends: list[int]) -> list[int]:
    """The places of the least hash (the last of equal ones) in the windows from each line to its end, ascending."""
    places: list[int] = []
    rising: deque[int] = deque()  # places in the window that are less than all after them
    following = 0
    for start, end in enumerate(ends):
        while following <= end:
            while rising and hashes[rising[-1]] >= hashes[following]:
                rising.pop()
            rising.append(following)
            following += 1
        while rising[0] < start:
            rising.popleft()
        if not places or places[-1] != rising[0]:
            places.append(rising[0])
    return places


def _fingerprints(words: int):
    """Per text: its fingerprints, and the runs of lines that begin or end with each.

    A run is as long as a passage can reach beyond the fingerprint of its first
    or last window: up to the line that makes ``words`` words beside it.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            seeds: list[tuple[int, int, int, int]] = []
            runs: list[tuple[int, int, int]] = []
            offsets = [0]
            for row, text in enumerate(batch["text"].to_pylist()):
                lines = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip()] if text else []
                before = [0, *accumulate(len(line.split()) for _, line in lines)]
                if before[-1] < words:
                    continue
                hashes = [xxhash.xxh64_intdigest(line) for _, line in lines]
                ends, end = [], 0
                for start in range(len(lines)):
                    while end < len(lines) and before[end + 1] - before[start] < words:
                        end += 1
                    if end == len(lines):
                        break
                    ends.append(end)
                for place in fingerprint_places(hashes, ends):
                    seeds.append((row, lines[place][0], before[place + 1] - before[place], _signed(hashes[place])))
                    runs.append((_signed(hashes[place]), lines[place][0], 0))
                    for step, last in ((1, len(lines)), (-1, -1)):
                        content, beside = hashes[place] + step, 0  # the same lines to the other side are another run
                        for at in range(place + step, last, step):
                            content = (content * BASE + hashes[at]) & 0xFFFFFFFFFFFFFFFF
                            beside += before[at + 1] - before[at]
                            runs.append((_signed(content), lines[at][0], beside))
                            if beside >= words:
                                break
                    offsets.append(len(runs))
            owner, *rest = np.array(seeds, np.int64).reshape(-1, 4).T
            fields = [pa.array(column) for column in np.array(runs, np.int64).reshape(-1, 3).T]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(owner)) for c in ("doc_id", "body")), *(pa.array(c) for c in rest),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.StructArray.from_arrays(fields, ["content", "edge", "beside"]))],
                ["doc_id", "body", "place", "words", "fingerprint", "runs"])
    return listed


def _signed(value: int) -> int:
    """An unsigned 64-bit number as the signed one of the same bits."""
    value &= 0xFFFFFFFFFFFFFFFF
    return value - (1 << 64) if value >> 63 else value


def repeated_runs(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, body, first, last): runs of lines around a fingerprint that stand earlier, by doc_id and line."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    seeds = stored(map_batches(
        docs.select("doc_id", "text", F.xxhash64("text").alias("body")), _fingerprints(words),
        f"doc_id {kind}, body long, place long, words long, fingerprint long, "
        "runs array<struct<content: long, edge: long, beside: long>>"), "line-fingerprints")
    part = F.pmod(F.xxhash64("doc_id", "body", "place"), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    position = F.struct("doc_id", "body", "place")
    several = (seeds.groupBy("fingerprint").agg(F.min(position).alias("a"), F.max(position).alias("b"))
               .filter("a != b").select("fingerprint", parts.alias("part")))
    met = (seeds.withColumn("part", part).join(several, ["fingerprint", "part"])
           .select("doc_id", "body", "place", "words", "part", F.inline("runs")))
    earliest = (met.groupBy("content").agg(F.min(position).alias("earliest"), F.max(position).alias("latest"))
                .filter("earliest != latest").select("content", "earliest", parts.alias("part")))
    beside = [F.max(F.when(side, F.col("beside")).otherwise(0))
              for side in (F.col("edge") < F.col("place"), F.col("edge") > F.col("place"))]
    return (met.join(earliest, ["content", "part"]).filter(position > F.col("earliest"))
            .groupBy("doc_id", "body", "place")
            .agg(F.min("edge").alias("first"), F.max("edge").alias("last"),
                 (F.max("words") + beside[0] + beside[1]).alias("held"))
            .filter(F.col("held") >= words).select("doc_id", "body", "first", "last"))


def remove_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Every row of ``docs``, its text without later repeats of passages.

    A passage is one or more whole lines with ``words`` or more words together.
    The copy in the document with the smallest doc_id stays (null ids come
    first). What stands before a passage's fingerprint and what stands after it
    may repeat different earlier texts. Adds n_lines and n_removed, replacing
    columns of these names. Lines without text don't count, and go only from
    inside a repeat. Rows equal in id and text are one document and treated
    alike. A null text stays null; a text of repeats only becomes empty.
    """
    own_id, own_body, own_runs = (free_name(docs, name) for name in ("removed_id", "removed_body", "removed_runs"))
    removed = (repeated_runs(docs, words).groupBy("doc_id", "body")
               .agg(F.collect_set(F.struct("first", "last")).alias(own_runs))
               .withColumnsRenamed({"doc_id": own_id, "body": own_body}))
    names, schema = with_fields(docs, "n_lines long, n_removed long")
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(removed[own_id])
                       & (F.xxhash64(docs["text"]) == removed[own_body]), "left").drop(own_id, own_body)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            texts, counts, gone = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch[own_runs].to_pylist()):
                lines = text.split("\n") if text is not None else []
                repeated = {i for run in runs or () for i in range(run["first"], run["last"] + 1)}
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in repeated)
                             if repeated else text)
                counts.append(len(lines))
                gone.append(len(repeated))
            own = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                   "n_removed": pa.array(gone, pa.int64())}
            yield pa.RecordBatch.from_arrays([own[n] if n in own else batch[n] for n in schema.names], schema.names)

    return map_batches(joined.select(*names, own_runs), cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later repeats of passages of 50 or more words."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
