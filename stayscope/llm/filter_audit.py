"""Audit of how document filters overlap, in every order of application.

Which of five filters a document fails decides which of their 32 subsets it
survives: one bit for each, so one 32-bit word. How many words of a group of
documents have a bit set is how many documents that subset keeps. These 32
counts give what each filter removes, in whatever order they are applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.shared import byte_texts, map_batches, small_batches, stored
from stayscope.sources.tables import read_table

#: Too short, too repetitive, too many capitals, odd symbols, copy of a document with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
#: By the filters a document fails, as bits: the subsets of filters that it survives, as bits.
SURVIVAL = np.array([sum(1 << subset for subset in range(SUBSETS) if not failed & subset) for failed in range(SUBSETS)], np.uint32)
SYMBOLS, CAPITALS = re.compile(rb"[#$%&*|]"), re.compile(rb"[A-Z]+")
LABELS = ("all", "good", "toxic")
CHUNK_BYTES = 4_000_000


def failed_filters(text: bytes) -> int:
    """The filters, as bits, that a text fails by itself."""
    words = text.split()
    capitals = sum(map(len, CAPITALS.findall(text)))
    characters = len(text.decode())
    return (len(words) < 200) | (2 * len(set(words)) < len(words)) << 1 | (50 * capitals > characters) << 2 | bool(SYMBOLS.search(text)) << 3


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, lowest bit first.

    Carry-save adders turn three words of one weight into one of the same
    weight and one of twice that, for all bits at once, until two are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:3 * third].reshape(3, third)
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(failed: DataFrame) -> DataFrame:
    """(part, label, subset, kept): documents that survive each subset of filters, zeros left out.

    ``failed``: (part, failed, good, toxic), one row for each document.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = SURVIVAL[batch["failed"].to_numpy(zero_copy_only=False)]
            flags = [np.full(len(words), True), *(batch[c].to_numpy(zero_copy_only=False) for c in LABELS[1:])]
            parts = batch["part"].dictionary_encode()
            number = parts.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(number, kind="stable")
            edges = np.searchsorted(number[order], np.arange(len(parts.dictionary) + 1))
            for part, (a, b) in zip(parts.dictionary.to_pylist(), zip(edges, edges[1:])):
                for label, flag in zip(LABELS, flags):
                    rows = order[a:b]
                    counts = bit_counts(words[rows[flag[rows]]])
                    held = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(held), pa.string()), pa.array([label] * len(held), pa.string()),
                         pa.array(held.astype(np.int32)), pa.array(counts[held])], ["part", "label", "subset", "kept"])

    counts = map_batches(failed, counted, "part string, label string, subset int, kept long")
    return counts.groupBy("part", "label", "subset").agg(F.sum("kept").alias("kept"))


def _steps(kept: dict[str, np.ndarray]) -> list[tuple]:
    """The report's rows of one part, given how many documents of each label each subset keeps."""
    every, good, toxic = (kept[label] for label in LABELS)
    n, whole = len(FILTERS), SUBSETS - 1
    shapley = [sum(factorial(size) * factorial(n - 1 - size) * int(every[s] - every[s | 1 << f])
                   for s in range(SUBSETS) if not s >> f & 1 for size in [s.bit_count()]) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        name, before = "".join(FILTERS[f] for f in order), 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = every[before] - every[after]
            rows.append((name, step, every[after], removed, every[0] - every[1 << f] - removed, every[whole ^ 1 << f] - every[whole],
                         good[before] - good[after], toxic[before] - toxic[after], shapley[f]))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, for each part, order of the filters and step.

    ``docs``: (doc_id, text, part); ``labels``: (doc_id, quality, toxic), 1 for
    good and for toxic documents. Per part and order: documents kept after the
    step, removed in it, redundant (failing its filter but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost among the
    removed, and shapley, the filter's removals added up over all orders.

    A null text is an empty one, a null part the part with an empty name.
    Repeated rows are documents of their own, but no copies of each other, as
    their ids are equal; a row without an id is no copy of any. Documents
    without a label are neither good nor toxic, and of several labels one that
    is 1 counts. Other columns are not read. Empty tables give no rows.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            failed = pa.array([failed_filters(text or b"") for text in byte_texts(batch["text"])], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["content"], failed],
                                             ["doc_id", "part", "content", "failed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    content = F.sha2(text, 256)
    single = stored(map_batches(
        docs.select("doc_id", "text", F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), content.alias("content")),
        judged, f"doc_id {kind}, part string, content string, failed int"), "failed-filters")
    # The first of equal texts is found by its own id, so that a text with very many copies is no large group.
    first = (single.filter("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    marked = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(column) == 1, F.lit(False))).alias(name)
                                            for column, name in (("quality", "good"), ("toxic", "toxic"))))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    failed = (single.join(first, ["doc_id", "content"], "left").join(marked, "doc_id", "left")
              .select("part", F.col("failed").bitwiseOR(copy).alias("failed"),
                      *(F.coalesce(name, F.lit(False)).alias(name) for name in LABELS[1:])))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                kept = {label: np.zeros(SUBSETS, np.int64) for label in LABELS}
                for row in counts:
                    kept[row["label"]][row["subset"]] = row["kept"]
                columns = zip(*_steps(kept))
                rows = len(FILTERS) * factorial(len(FILTERS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * rows, pa.string()), pa.array(next(columns), pa.string()), pa.array(next(columns), pa.int32()),
                     *(pa.array(column, pa.int64()) for column in columns)], names)

    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    names = ["part", "filter_order", "step", *numbers]
    # Three labels of 32 subsets at most for each part.
    parts = survivors(failed).groupBy("part").agg(F.collect_list(F.struct("label", "subset", "kept")).alias("counts"))
    return map_batches(parts, reported, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in numbers))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    docs = read_table(spark, data_dir, "documents").withColumn("part", F.col("source"))
    return audit_filters(docs, read_table(spark, data_dir, "labels"))
