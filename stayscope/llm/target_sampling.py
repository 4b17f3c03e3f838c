"""Importance resampling towards a target set by hashed word runs.

A text is scanned once: of its words, joined by single separators, only the
running CRCs at the words' edges are kept. The CRC of any run of words follows
from the two at its edges. The earlier one, shifted over the run's length (a
linear map over GF(2)), cancels what stands before the run. So runs of any
length are hashed without reading their bytes again.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.llm.shared import ALPHANUMERIC, byte_texts, map_batches, small_batches, stored
from stayscope.sources.tables import read_table

#: Words in the longest run, and buckets that runs are hashed to.
RUN_WORDS, BUCKETS = 1, 10_000
#: Shorter texts aren't drawn; of the others, so many percent are.
LEAST_WORDS, PERCENT, SEED = 20, 10, 2024
CHUNK_BYTES = 4_000_000


@cache
def _shift_table(power: int) -> np.ndarray:
    """What 2**power zero bytes make of a CRC, for each value of each of its four bytes."""
    if power:
        half = _shift_table(power - 1)
        return _shifted(half.copy(), half)
    # Without its inversions, a CRC is linear, so one zero byte's effect is taken from the library.
    value = np.arange(256, dtype=np.uint32)
    step = np.array([zlib.crc32(b"\0", int(v) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for v in value], np.uint32)
    return np.stack([step, *(value << np.uint32(8 * place) for place in range(3))])


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


def after_zeros(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs shifted over so many bytes each."""
    crc = crc.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> power & 1)
        crc[rows] = _shifted(crc[rows], _shift_table(power))
    return crc


def run_crcs(words: list[bytes], longest: int) -> list[np.ndarray]:
    """For 1 to ``longest`` words: the CRC-32 of every run of so many words, joined by one space."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    # Each word is read with the space before it, but for the first.
    parts = (word if first else b" " + word for first, word in zip([True] + [False] * len(words), words))
    after = np.fromiter(accumulate(parts, lambda crc, part: zlib.crc32(part, crc), initial=0), np.uint32, len(words) + 1)
    before = after[:-1].copy()
    before[1:] = ~_shifted(~before[1:] ^ np.uint32(32), _shift_table(0))  # one space further
    after = after[1:]
    return [after[n - 1:] ^ after_zeros(before[:len(words) - n + 1], ends[n - 1:] - starts[:len(words) - n + 1])
            for n in range(1, longest + 1) if n <= len(words)]


def _batch_buckets(batch: pa.RecordBatch, longest: int, buckets: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words of each text, the buckets of all its runs, and the text each run belongs to."""
    texts = [(text or b"").translate(ALPHANUMERIC).split() for text in byte_texts(batch["text"])]
    crcs = [np.concatenate([np.empty(0, np.uint32), *run_crcs(words, longest)]) for words in texts]
    owner = np.repeat(np.arange(len(texts)), list(map(len, crcs)))
    return list(map(len, texts)), np.concatenate(crcs) % np.uint32(buckets), owner


def bucket_counts(docs: DataFrame, longest: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in small_batches([batch], "text", CHUNK_BYTES):
                total += np.bincount(_batch_buckets(part, longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    sums = map_batches(docs.select("text"), counted, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    for row in sums.collect():  # one row for each bucket
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the raw texts."""
    whole, wanted = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float(t + 1) * whole / (float(s + 1) * wanted)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def _noise(doc_id: object, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution, fixed by the id."""
    draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            n_words, bucket, owner = _batch_buckets(batch, longest, len(gains))
            runs = np.bincount(owner, minlength=len(n_words))
            sums = np.diff(np.r_[0, np.cumsum(gains[bucket])][np.r_[0, np.cumsum(runs)]])
            weight = sums // np.maximum(runs, 1)
            noise = np.array([_noise(doc_id, seed) for doc_id in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(runs), pa.array(weight), pa.array(weight + noise)],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), scored,
                       f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, longest: int = RUN_WORDS, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``; rank is null if it isn't drawn.

    ``docs``: (doc_id, text); ``target``: (text). The weight is the mean gain of
    a text's runs of 1 to ``longest`` words. The score adds noise fixed by
    doc_id, so the highest scores are a draw by weight without replacement.
    ``percent`` of the texts with ``least_words`` words are drawn, rank 1 first.

    A null or empty text has no runs and weight 0. Repeated rows count and are
    drawn one by one. Equal scores go by doc_id, null ids first. Other columns
    of the tables are not read. An empty target favours rare words; empty
    ``docs`` give an empty result.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(weighted(docs, gains, longest, seed), "target-scores")
    eligible = F.col("n_words") >= least_words
    # Scores are thousandths of logarithms, so there are some ten thousand different ones at any size.
    counts = scored.filter(eligible).groupBy("score").count().orderBy(F.desc("score")).collect()
    ahead = [0, *accumulate(row["count"] for row in counts)]
    drawn = percent * ahead[-1] // 100
    reached = [(row.score, before) for row, before in zip(counts, ahead) if before < drawn]
    least = reached[-1][0] if reached else None
    near = F.coalesce(eligible & (F.col("score") >= F.lit(least).cast("long")), F.lit(False))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    rank = F.col("ahead") + within
    ranked = (scored.filter(near).join(F.broadcast(spark.createDataFrame(reached, "score long, ahead long")), "score")
              .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    columns = [*scored.columns, "rank"]
    return ranked.select(columns).union(scored.filter(~near).withColumn("rank", F.lit(None).cast("long")).select(columns))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents of 20 or more words, drawn towards the benchmark's vocabulary."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
