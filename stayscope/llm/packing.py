"""Packing of tokenised texts into training sequences by best fit.

Texts are sorted by length over all tasks and numbered within each length.
Then the longest not yet placed go, all of one length at once, to the smallest
gaps that hold them; the gaps shrink, and the next length follows. Texts of one
length are interchangeable, and so are gaps of one size. So a sweep matches
ranges of numbers, and its state is bounded by the sequence length, not by the
number of texts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayscope.llm.shared import map_batches, small_batches, stored
from stayscope.sources.tables import read_table

SEQUENCE = 1024
END_ID = 2
CHUNK_BYTES = 4_000_000
#: How byte-level BPE splits a text before it merges within the parts.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer's JSON; added tokens that stand in a text keep their own ids.

    The JSON writes printable bytes as characters of the same number and the
    others, in order, as those from 256 on. Its ids follow the order of merges.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    content = json.loads(definition)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids under a byte-level BPE tokenizer's JSON.

    The fast encoder's pattern search gives up on white space of about a
    million characters; the tokenizer itself, slower, encodes such texts.
    """
    fast = byte_encoder(definition)
    whole: list[Tokenizer] = []

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not whole:
                whole.append(Tokenizer.from_str(definition))
            return np.array(whole[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return ids


def tokenized_pieces(docs: DataFrame, definition: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and end id, cut only if over a sequence."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(shared.value)
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            rows: list[tuple] = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                first = total % sequence or sequence
                edges = [0, *range(first, total + 1, sequence)]
                rows += [(row, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
            owner, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows of (length, first number, first sequence, pieces side by side,
    offset): the pieces of a length from that number on, up to the next row's,
    fill sequences one after another, so many in each. One sweep places all
    pieces of a length, the longest first, each in the smallest gap that holds it.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(sequence)]  # by size: first sequence, how many
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], 0

        def fill(first: int, size: int, side: int, many: int, length: int = length) -> None:
            """Puts ``side`` pieces in each of ``many`` sequences with gaps of this size."""
            nonlocal left, placed
            rows.append((length, placed, first, side, sequence - size))
            left, placed = left - side * many, placed + side * many
            gaps[size - side * length].append((first, many))

        for size in range(length, sequence):
            while left and gaps[size]:
                first, many = gaps[size].pop()
                side = min(size // length, left)
                used = min(many, left // side)
                if used < many:
                    gaps[size].append((first + used, many - used))
                fill(first, size, side, used)
        while left:
            side = min(sequence // length, left)
            many = left // side
            fill(opened, sequence, side, many)
            opened += many
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, definition: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with the sequence and the offset they are packed at.

    ``definition``: the tokenizer's JSON. A null text is an empty one, which
    has its end id only. Repeated rows are packed as documents of their own.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, definition, sequence, end_id), "pieces")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64("doc_id", "piece", "ids_crc32")
    by_length = pieces.repartitionByRange(tasks, "length", spread).withColumn("task", F.spark_partition_id())

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the pieces of each length within the task."""
        seen = np.zeros(sequence + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=sequence + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "number"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in by_length.schema)
    by_length = stored(map_batches(by_length, numbered, f"{fields}, number long"), "pieces-by-length")
    # A task holds neighbouring lengths, so these are few more rows than tasks and lengths together.
    held = by_length.groupBy("length", "task").count().orderBy("length", "task").collect()
    counts: dict[int, int] = {}
    before = {}
    for row in held:
        before[row.length, row.task] = counts.get(row.length, 0)
        counts[row.length] = counts.get(row.length, 0) + row["count"]
    plan = best_fit(counts, sequence)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    width = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * width + plan[:, 1]
    shared, names = spark.sparkContext.broadcast((plan, keys, before)), pieces.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, keys, before = shared.value
        for batch in batches:
            length, task = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "task"))
            number = batch["number"].to_numpy(zero_copy_only=False) + [before[key] for key in zip(length, task)]
            _, first, sequence_id, side, offset = plan[np.searchsorted(keys, length * width + number, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(sequence_id + (number - first) // side),
                 pa.array(offset + (number - first) % side * length)],
                [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(by_length, placed, f"{fields}, sequence_id long, offset long")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_definition())
