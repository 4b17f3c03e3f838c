"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length. Each query first meets the
bucket of the longest vectors, whose k-th best product is a lower bound. A
later bucket matters to a query only if its longest vector could reach that
bound, so the buckets to visit are the first ones. There the bound gives a
least cosine. If that is high, candidates are pruned by the ranges it allows
for the query's largest coordinates; if not, by length. The products of the
rest are then computed exactly.

Equal vectors have equal products, so equal queries are asked once, and of equal
candidates only the smallest ids can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.llm.shared import map_batches, stored
from stayscope.sources.tables import read_table

#: Vectors in a bucket and queries in a block, about.
BUCKET, BLOCK = 8192, 512
#: Query blocks that meet a bucket in one task.
BLOCKS_A_TASK = 4
#: From this least cosine on, coordinates prune; so many of them.
COORDINATE_COSINE, COORDINATES = 0.5, 4
#: Room for rounding where a bound of lengths is tested.
SLACK = 1 + 1e-9
BLOCK_FIELDS = "bucket int, longest double, ids binary, lengths binary, vectors binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's vectors as one row, the longest first; the task's number is the bucket's."""
    ids, vectors = [], []
    for batch in batches:
        ids.append(batch["vec_id"].to_numpy(zero_copy_only=False))
        vectors += batch["vector"].to_pylist()
    if not vectors:
        return
    table = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, vector in enumerate(vectors):
        table[row, :len(vector)] = vector
    lengths = np.sqrt((table.astype(np.float64) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    yield pa.RecordBatch.from_pydict(
        {"bucket": pa.array([TaskContext.get().partitionId()], pa.int32()), "longest": [lengths[order[0]]], "ids": [np.concatenate(ids)[order].tobytes()],
         "lengths": [lengths[order].tobytes()], "vectors": [table[order].tobytes()]})


def _blocks(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """The vectors in groups of about ``size`` of similar length, each packed into a row."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = vectors.repartitionByRange(max(1, -(-count // size)), length.desc(), F.xxhash64("vec_id"))
    return map_batches(parts, _packed, BLOCK_FIELDS)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"])
    return ids, lengths, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1).astype(np.float64)


def _candidates(query: np.ndarray, length: float, bound: float, lengths: np.ndarray,
                vectors: np.ndarray) -> np.ndarray:
    """Rows of a bucket, sorted by length, whose product with the query may reach the bound."""
    if bound <= 0 or not length:
        return np.arange(len(lengths))
    reach = int(np.searchsorted(-lengths, -bound / length / SLACK, "right"))
    cosine = bound / (length * lengths[0]) / SLACK if len(lengths) and lengths[0] else 2.0
    rows = np.arange(reach)
    if cosine < COORDINATE_COSINE or not reach:
        return rows
    angle = np.arccos(min(1.0, cosine))
    for axis in np.argsort(-np.abs(query))[:COORDINATES]:
        own = np.arccos(np.clip(query[axis] / length, -1, 1))
        low, high = np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle))
        share = vectors[rows, axis] / lengths[rows]
        rows = rows[(share >= low - 1e-9) & (share <= high + 1e-9)]
    return rows


def _best(query: np.ndarray, length: float, bound: float, bucket: tuple, k: int) -> tuple:
    """The k best of a bucket's vectors that reach the bound: ids and products, ties to the smaller id."""
    ids, lengths, vectors = bucket
    rows = _candidates(query, length, bound, lengths, vectors)
    width = min(len(query), vectors.shape[1])
    products = vectors[rows, :width] @ query[:width]
    rows, products = rows[products >= bound], products[products >= bound]
    if len(rows) > k:
        least = np.partition(products, len(products) - k)[len(products) - k]
        rows, products = rows[products >= least], products[products >= least]
    order = np.lexsort((ids[rows], -products))[:k]
    return ids[rows][order], products[order]


def _top(query: str, size: int) -> Column:
    rank = F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), "vec_id"))
    return F.when(rank <= size, rank)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest products for each query row.

    ``vectors``: (vec_id, vector) of whole numbers; products are exact below
    2**53. Rows with a null id or vector, or a null component, take no part. A
    query's own id is no candidate. Missing components of shorter vectors are
    0. Of several rows with one id, the one with the smallest vector takes part.
    Other columns are not read, and empty tables give no rows.
    """
    vectors = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asks"))
               .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())))
    vectors = stored(vectors.groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("own")).select("vec_id", "own.*"), "vectors")
    spark, enough = vectors.sparkSession, k + 1  # one of them may be the query itself
    among_equal = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = stored(vectors.withColumn("copy", among_equal).filter(F.col("copy") <= enough).select("vec_id", "vector"), "candidates")
    asked = stored(vectors.filter("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "asked-vectors")
    buckets = stored(_blocks(candidates, BUCKET, candidates.count()), "vector-buckets")
    # One row for each bucket, the longest vectors first.
    numbers, tops = np.array(buckets.select("bucket", "longest").orderBy("bucket").collect() or [(0, 0)]).T
    # One bucket, of a set size, goes to all tasks.
    longest = spark.sparkContext.broadcast([row.asDict() for row in buckets.filter(F.col("bucket") == int(numbers[0])).collect()])

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's last best product among the longest vectors, and the last bucket that may beat it."""
        for batch in batches:
            for row in batch.to_pylist():
                _, lengths, queries = _unpacked(row)
                bounds = np.full(len(lengths), -np.inf)
                bucket = _unpacked(longest.value[0])
                for i, query in enumerate(queries):
                    found = _best(query, lengths[i], -np.inf, bucket, enough)[1]
                    if len(found) == enough:
                        bounds[i] = found[-1]
                needed = [len(tops) if bound <= 0 else int((tops * length * SLACK >= bound).sum())
                          for bound, length in zip(bounds, lengths)]
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([row["bucket"]], pa.int32()), "ids": [row["ids"]], "lengths": [row["lengths"]],
                     "vectors": [row["vectors"]], "bounds": [bounds.tobytes()],
                     "last": pa.array([numbers[max(needed) - 1]], pa.int32())})

    def searched(blocks: pa.Table, bucket: pa.Table) -> pa.Table:
        """The best of one bucket for the queries of a few blocks."""
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        for held in bucket.to_pylist():
            unpacked = _unpacked(held)
            for row in blocks.to_pylist():
                ids, lengths, queries = _unpacked(row)
                bounds = np.frombuffer(row["bounds"])
                for i in np.flatnonzero((bounds <= 0) | (lengths * held["longest"] * SLACK >= bounds)):
                    found, scores = _best(queries[i], lengths[i], bounds[i], unpacked, enough)
                    for column, part in zip(columns, (np.full(len(found), ids[i]), found, scores.astype(np.int64))):
                        column.append(part)
        return pa.table(dict(zip(("asked_id", "vec_id", "score"), map(np.concatenate, columns))))

    blocks = stored(map_batches(_blocks(asked, BLOCK, asked.count()), bounded,
                                "block int, ids binary, lengths binary, vectors binary, bounds binary, last int"), "query-blocks")
    # A bucket is repeated for every few blocks, so that the first ones, which all visit, are many tasks.
    parts = blocks.agg(F.max("block")).first()[0]
    every = F.sequence(F.lit(0), F.lit((parts or 0) // BLOCKS_A_TASK))
    met = blocks.withColumn("part", F.floor(F.col("block") / BLOCKS_A_TASK).cast("int")).withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), "last")))
    dealt = buckets.withColumn("part", F.explode(every))
    found = (met.groupBy("bucket", "part").cogroup(dealt.groupBy("bucket", "part"))
             .applyInArrow(searched, "asked_id long, vec_id long, score long"))
    best = (found.withColumn("rank", _top("asked_id", enough)).filter("rank IS NOT NULL").groupBy("asked_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")))
    answers = asked.withColumnRenamed("vec_id", "asked_id").join(best, "asked_id").select("vector", "best")
    own = (vectors.filter("asks").select(F.col("vec_id").alias("query_id"), "vector").join(answers, "vector")
           .select("query_id", F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("best")))
    return own.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding, by products of components in 64ths rounded down."""
    table = read_table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return nearest(table.filter(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, 20)
