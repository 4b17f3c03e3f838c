"""Language-model scores: how probable each text is under a model of the corpus.

The model (``lm_model``) is a gated recurrent network over words. Every
training text is counted and read by it: tasks train on their own texts from
common weights, whose average starts the next round. Counts of all words come
from the whole corpus. A bounded dictionary holds the most frequent; rarer
words meet their counts in a join.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import gru, lm_model
from stayscope.llm.shared import byte_texts, fold_of, map_batches, small_batches, stored
from stayscope.sources.tables import read_table

#: Most words in the dictionary that each task holds.
DICTIONARY_WORDS = 200_000
#: Texts of a task that are laid side by side at once, in bytes. Long texts allow many lanes only in large chunks.
CHUNK_BYTES = 24_000_000
#: Sixteenths of the training texts that each round of training reads; together all of them.
ROUNDS = ((0, 1), (1, 4), (4, 16))
TRAIN_LANES, SCORE_LANES = 192, 512
LEARNING_RATE = 0.01


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then an empty word for the end."""
    return [*(text or b"").lower().split(), b""]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its spelling class and count, added up within the task as far as memory allows."""
    def rows() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(words, pa.binary()),
             "spelling": pa.array([int(lm_model.ENDINGS[w[-1]]) if w else 0 for w in words], pa.int32()),
             "n": pa.array(counts.values(), pa.int64())})

    counts: Counter = Counter()
    for batch in small_batches(batches, "text", CHUNK_BYTES):
        for text in byte_texts(batch["text"]):
            counts.update(words_of(text))
        if len(counts) > 500_000:
            yield rows()
            counts.clear()
    if counts:
        yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, spelling, n): occurrences of every word in the texts; the empty word ends each text."""
    return (map_batches(docs.select("text"), _counted, "word binary, spelling int, n long")
            .groupBy("word", "spelling").agg(F.sum("n").alias("n")))


class Dictionary:
    """The most frequent words with their counts, and figures of all the others."""

    def __init__(self, counts: DataFrame, most: int):
        band = F.floor(F.log2("n") * 8)
        bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect()
        taken, lowest = 0, None
        for row in sorted(bands, key=lambda r: -r.band):
            taken += row.words
            if taken > most:
                break
            lowest = row.band
        common = counts.filter(band >= lowest).select("word", "n").collect() if lowest is not None else []
        found = {bytes(row.word): row.n for row in common}
        spellings = counts.groupBy("spelling").agg(F.count("*").alias("words"), F.sum("n").alias("n"),
                                                   F.sum(F.when(F.length("word") == 0, F.col("n"))).alias("ends"))
        self.words, self.total, ends = 0, 0, 0
        self.other_words = np.zeros(lm_model.SPELLINGS)
        self.other_total = np.zeros(lm_model.SPELLINGS)
        for row in spellings.collect():
            self.words, self.total, ends = self.words + row.words, self.total + row.n, ends + (row.ends or 0)
            self.other_words[row.spelling], self.other_total[row.spelling] = row.words, row.n
        found[b""] = ends
        order = sorted(found, key=lambda w: (w != b"", -found[w], w))
        self.index = {word: i for i, word in enumerate(order)}
        self.counts = np.array([found[word] for word in order], np.int64)
        self.symbols = np.array([i if i < lm_model.FREQUENT else
                                 lm_model.FREQUENT + lm_model.ENDINGS[word[-1]]
                                 for i, word in enumerate(order)], np.int32)
        for word in order[:lm_model.FREQUENT]:
            spelling = lm_model.ENDINGS[word[-1]] if word else 0
            self.other_words[spelling] -= found[word] > 0
            self.other_total[spelling] -= found[word]

    def frequent(self) -> np.ndarray:
        """Counts of the model's frequent words, 0 where there are fewer words."""
        out = np.zeros(lm_model.FREQUENT)
        out[:len(self.counts[:lm_model.FREQUENT])] = self.counts[:lm_model.FREQUENT]
        return out

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Each word's dictionary place (-1: none) and model symbol, and the words that have no place."""
        places = np.fromiter(map(self.index.get, words, repeat(-1)), np.int32, len(words))
        symbols = self.symbols[places]
        missing = np.flatnonzero(places < 0)
        rare = [words[i] for i in missing]
        symbols[missing] = lm_model.FREQUENT + lm_model.ENDINGS[[w[-1] for w in rare]] if rare else 0
        return places, symbols, rare


def _train(docs: DataFrame, dictionary, weights: dict) -> dict:
    """Weights after one pass over the texts: the tasks' own, averaged by the words they read."""
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: value.copy() for name, value in weights.items()}
        adam, read = gru.Adam(own, LEARNING_RATE), 0
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            texts = [dictionary.value.look_up(words_of(t))[1] for t in byte_texts(batch["text"])]
            lm_model.run(own, texts, TRAIN_LANES, adam)
            read += sum(map(len, texts))
        if read:
            scaled = {name: value.astype(np.float64) * read for name, value in own.items()}
            yield pa.RecordBatch.from_pydict({"read": [read], "weights": [pickle.dumps(scaled)]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                part = pickle.loads(row["weights"])
                total = part if total is None else {k: total[k] + part[k] for k in part}
                read += row["read"]
        if read:
            yield pa.RecordBatch.from_pydict({"read": [read], "weights": [pickle.dumps(total)]})

    schema = "read long, weights binary"
    parts = map_batches(docs.select("text"), learned, schema)
    groups = max(1, round(docs.sparkSession.sparkContext.defaultParallelism ** 0.5))
    sums = map_batches(parts.repartition(groups), added, schema).collect()
    read = sum(row.read for row in sums)
    if not read:
        return weights
    loaded = [pickle.loads(row.weights) for row in sums]
    return {k: (sum(part[k] for part in loaded) / read).astype(np.float32) for k in weights}


def score_texts(docs: DataFrame, held_out: Column, dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """Each document with its unigram and recurrent-model log10 probabilities.

    ``held_out`` says which rows are scored only; the others are learned from
    as well. Adds n_tokens, n_known, train_tokens, base_score and score to
    doc_id and held_out. A null or empty text is one end token. Repeated rows
    are scored as rows of their own. Without any training row, every word is
    unknown: base_score is 0 and the model stays at its start.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    training = docs.filter("NOT held_out")
    counts = stored(word_counts(training), "word-counts")
    words = Dictionary(counts, dictionary_words)
    held = spark.sparkContext.broadcast(words)
    weights = lm_model.start(words.frequent(), words.other_total)
    sixteenth = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(16))
    for first, end in ROUNDS:
        weights = _train(training.filter((sixteenth >= first) & (sixteenth < end)), held, weights)

    inside = np.log10(words.other_total + words.other_words + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        logs = np.r_[np.log10(known.counts + 1.0), 0.0]
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            out: dict = {k: [] for k in ("n_tokens", "n_known", "known_log", "other_log", "rare")}
            texts = []
            for text in byte_texts(batch["text"]):
                places, symbols, rare = known.look_up(words_of(text))
                texts.append(symbols)
                other = symbols >= lm_model.FREQUENT
                out["n_tokens"].append(len(places))
                out["n_known"].append(int((known.counts[places[places >= 0]] > 0).sum()))
                out["known_log"].append(float(logs[places].sum()))
                out["other_log"].append(float(logs[places[other]].sum()
                                              - inside[symbols[other] - lm_model.FREQUENT].sum()))
                out["rare"].append(rare)
            model = lm_model.run(weights, texts, SCORE_LANES) / np.log(10)
            out["other_log"] = np.array(out["other_log"]) + model
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["held_out"], pa.array(out["n_tokens"], pa.int64()),
                 pa.array(out["n_known"], pa.int64()), pa.array(out["known_log"]), pa.array(out["other_log"]),
                 pa.array(out["rare"], pa.list_(pa.binary()))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_log", "other_log", "rare"])

    rows = stored(
        map_batches(
            docs.select(F.monotonically_increasing_id().alias("row"), "*"), scored, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
            "n_tokens long, n_known long, known_log double, other_log double, rare array<binary>"), "lm-scores")
    rare = (rows.select("row", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log")))
    found_log = F.coalesce("found_log", F.lit(0.0))
    return (rows.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(words.total).cast("long").alias("train_tokens"),
                    (F.col("known_log") + found_log
                     - F.col("n_tokens") * F.log10(F.lit(float(words.total + words.words + 1)))).alias("base_score"),
                    (F.col("other_log") + found_log).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those whose id falls in fold 2 of 7 are held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, fold_of(F.col("doc_id"), 7) == 2)
