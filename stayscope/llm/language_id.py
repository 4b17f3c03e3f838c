"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and labels every byte with
a language. A text's answer is the mean over all its bytes. As the state spans
one word, a task runs the network once for each distinct word and weighs the
result by how often the word occurs, so the whole text counts at little cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import gru
from stayscope.llm.shared import fold_of, map_batches, small_batches, with_fields
from stayscope.sources.tables import read_table

UNDETERMINED = "und"
#: The classifier learns from all words of about so many labelled documents of each language.
SAMPLE_DOCUMENTS = 400
HIDDEN, TRAINING_STEPS, BATCH_WORDS = 16, 300, 256
#: Longer words are read in pieces of this many bytes.
PIECE = 16
CHUNK_BYTES = 4_000_000
CACHED_WORDS = 600_000


def _arranged(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as (steps, words), which of them are real, and each one's place when read backwards."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = int(lengths.max())
    codes = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width).T
    steps = np.arange(width)[:, None]
    return codes, steps < lengths, np.maximum(lengths - 1 - steps, 0)


def _turned(values: np.ndarray, mirror: np.ndarray) -> np.ndarray:
    """Values of one reading direction, ordered for the other."""
    return values[mirror, np.arange(mirror.shape[1])]


def _read(weights: dict, pieces: list[bytes], traces: tuple[list, list] | None = None) -> tuple:
    """Both directions' states, each in its own order, and the language probabilities at every byte."""
    codes, real, mirror = _arranged(pieces)
    keep, zero = np.ones(codes.shape, np.float32), np.zeros((codes.shape[1], HIDDEN), np.float32)
    flipped = _turned(codes, mirror)
    ahead, _ = gru.forward(weights["ahead"][codes], zero, keep, weights["ahead_state"], traces and traces[0])
    back, _ = gru.forward(weights["back"][flipped], zero, keep, weights["back_state"], traces and traces[1])
    by_ahead, by_back = ((states.reshape(-1, HIDDEN) @ part).reshape(*codes.shape, -1) for states, part in
                         ((ahead, weights["label"][:HIDDEN]), (back, weights["label"][HIDDEN:])))
    odds = np.exp(by_ahead + _turned(by_back, mirror) + weights["label_bias"])
    return codes, flipped, real, mirror, keep, ahead, back, odds / odds.sum(2, keepdims=True)


def train(examples: dict[str, Counter], steps: int = TRAINING_STEPS) -> tuple[list[str], dict]:
    """Languages and weights learned from each language's word counts, by backpropagation through time.

    A word used by several languages is labelled with its shares of them.
    """
    languages = sorted(examples)
    words = sorted({word for counts in examples.values() for word in counts})
    shares = np.array([[examples[lang][w] for lang in languages] for w in words], np.float64)
    shares /= shares.sum(0)
    weight = shares.sum(1)
    labels = (shares / weight[:, None]).astype(np.float32)
    random = np.random.default_rng(11)

    def normal(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.25).astype(np.float32)

    weights = {"ahead": normal(256, 3 * HIDDEN), "ahead_state": normal(HIDDEN, 3 * HIDDEN),
               "back": normal(256, 3 * HIDDEN), "back_state": normal(HIDDEN, 3 * HIDDEN),
               "label": normal(2 * HIDDEN, len(languages)), "label_bias": np.zeros(len(languages), np.float32)}
    adam = gru.Adam(weights, 0.01)
    for _ in range(steps if len(languages) > 1 else 0):
        batch = random.choice(len(words), BATCH_WORDS, p=weight / weight.sum())
        traces: tuple[list, list] = ([], [])
        codes, flipped, real, mirror, keep, ahead, back, odds = _read(weights, [words[i] for i in batch], traces)
        error = (odds - labels[batch]) * real[..., None] / np.float32(real.sum())
        turned = _turned(error, mirror) * real[..., None]
        grads = {"label": np.concatenate([np.tensordot(ahead, error, ((0, 1), (0, 1))),
                                          np.tensordot(back, turned, ((0, 1), (0, 1)))]),
                 "label_bias": error.sum((0, 1))}
        for name, grad, inputs, trace in (("ahead", error @ weights["label"][:HIDDEN].T, codes, traces[0]),
                                          ("back", turned @ weights["label"][HIDDEN:].T, flipped, traces[1])):
            by_gates, grads[f"{name}_state"] = gru.backward(grad, keep, weights[f"{name}_state"], trace)
            grads[name] = gru.sums_by(inputs.ravel(), by_gates.reshape(-1, 3 * HIDDEN), 256)
        adam.apply(grads)
    return languages, weights


class Reader:
    """Sums of the network's byte labels for texts, with the words read so far kept."""

    def __init__(self, weights: dict):
        self.weights = weights
        self.places: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(weights["label_bias"]) + 1))

    def _learn(self, words: list[bytes]) -> None:
        """Labels of new words: summed probabilities by language, then the number of bytes."""
        pieces = [(len(w[at:at + PIECE]), row, w[at:at + PIECE])
                  for row, w in enumerate(words) for at in range(0, len(w), PIECE)]
        pieces.sort()
        sums = np.zeros((len(words), self.sums.shape[1]))
        for at in range(0, len(pieces), 1024):
            part = pieces[at:at + 1024]
            _, _, real, *_, odds = _read(self.weights, [p[2] for p in part])
            found = np.c_[(odds * real[..., None]).sum(0), real.sum(0)]
            np.add.at(sums, [p[1] for p in part], found)  # a long word has several pieces
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.sums = np.r_[self.sums, sums]

    def read(self, texts: list[list[bytes]]) -> np.ndarray:
        """A row for each list of words: mean probability by language over all bytes."""
        if len(self.places) > CACHED_WORDS:
            self.places, self.sums = {}, self.sums[:0]
        new = set().union(*texts) - self.places.keys()
        if new:
            self._learn(sorted(new))
        out = np.zeros((len(texts), self.sums.shape[1]))
        for row, words in enumerate(texts):
            if words:
                places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
                out[row] = self.sums[places].sum(0)
        return out[:, :-1] / np.maximum(out[:, -1:], 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", CHUNK_BYTES):
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.setdefault(lang, Counter()).update(
                w[at:at + PIECE] for w in text.lower().encode().split() for at in range(0, len(w), PIECE))
        rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
        yield pa.RecordBatch.from_pydict({name: [row[i] for row in rows] for i, name in enumerate(("lang", "word", "n"))},
                                         pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]))


def labelled_words(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> dict[str, Counter]:
    """Word counts by language from a hash sample of about ``documents`` labelled documents of each."""
    docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    found = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not found:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, min(1.0, documents / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    sample = docs.filter(chance < share[F.col("lang")]).select("lang", "text")
    counts = (map_batches(sample, _word_counts, "lang string, word binary, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    examples: dict[str, Counter] = {}
    for row in counts.orderBy("lang", "word").collect():
        examples.setdefault(row.lang, Counter())[bytes(row.word)] = row.n
    return examples


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every row of ``docs`` with held_out, lang_pred and score (the mean probability, 0 to 1) added.

    Learns from rows not held out that have a text and a language. A text that
    is null or has no letter is ``und`` with score 0; so is every text when
    there is nothing to learn from. Columns of these names are replaced.
    """
    docs = docs.withColumn("held_out", held_out)
    names, schema = with_fields(docs, "lang_pred string, score double")
    languages, weights = [], {}
    examples = labelled_words(docs.filter("NOT held_out").select("doc_id", "lang", "text"))
    if examples:
        languages, weights = train(examples)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(weights) if languages else None
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            texts = [text.lower() if text else "" for text in batch["text"].to_pylist()]
            lettered = np.array([bool(languages) and any(map(str.isalpha, text)) for text in texts], bool)
            odds = reader.read([text.encode().split() for text in texts]) if reader else np.zeros((len(texts), 1))
            best = odds.argmax(1)
            found = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            scores = np.where(lettered, np.clip(odds[np.arange(len(texts)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(found, pa.string()), pa.array(scores)], schema.names)

    return map_batches(docs, labelled, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; fold 1 of 3 is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return identify(docs, fold_of(F.col("doc_id"), 3) == 1).select("doc_id", "held_out", "lang_pred", "score")
