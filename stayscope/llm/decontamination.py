"""Benchmark decontamination: which texts hold passages of test items.

Each task indexes its shard of the training texts (``fm_index``) and searches
it for every window of test words. An occurrence holds test words only, so the
index takes just the stretches of such words that are long enough for one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.fm_index import FMIndex
from stayscope.llm.shared import ALPHANUMERIC, byte_texts, map_batches, small_batches, with_fields
from stayscope.sources.tables import read_table

WINDOW = 13
#: A text is contaminated if test passages make up at least one word in so many.
ONE_IN = 20
SHARD_BYTES = 8_000_000
#: Test items are searched in blocks of about this many bytes, one in memory at a time.
BLOCK_BYTES = 8_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """Stretches of ASCII letters, digits and any non-ASCII characters; A-Z lower-cased."""
    return (text or b"").translate(ALPHANUMERIC).split()


class Phrases:
    """The windows of some test items as numbers, and the items that have each."""

    def __init__(self, items: list[tuple[object, str]], window: int):
        found: dict[tuple, set[str]] = {}
        for item, text in items:
            words = words_of(text.encode())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at:at + window]), set()).add(str(item))
        self.items = list(found.values())
        self.numbers = {w: i + 2 for i, w in enumerate(sorted({w for phrase in found for w in phrase}))}
        self.lengths = np.array([len(phrase) for phrase in found], np.int64)
        self.table = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.table[row, :len(phrase)] = [self.numbers[w] for w in phrase]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and place of every occurrence among the words; an empty word ends each text."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, ids > 1, False]))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= (self.lengths.min() if len(self.lengths) else 1)
        starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1  # with the break after it
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        source = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        phrase, place = FMIndex(np.r_[ids, 1][source], len(self.numbers) + 2).find(self.table, self.lengths)
        return phrase, source[place]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, one_in: int = ONE_IN) -> DataFrame:
    """Every row of ``docs`` with the test passages in its text.

    ``items``: (item_id, text); rows without an id or words take no part. Adds
    n_words, n_hit (words in any occurrence of a window), n_items, items_sha256
    (the items' ids), contaminated and spans (the merged stretches of hit words
    as [start, end) word numbers), replacing columns of these names. A null or
    empty text has no words and isn't contaminated.
    """
    context = docs.sparkSession.sparkContext
    items = items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    held = [context.broadcast(Phrases([tuple(r) for r in items.filter(part == b).collect()], window))
            for b in range(blocks)]
    names, schema = with_fields(docs, "n_words long, n_hit long, n_items long, items_sha256 string, "
                                      "contaminated boolean, spans array<struct<start:long,end:long>>")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", SHARD_BYTES):
            texts = [words_of(text) for text in byte_texts(batch["text"])]
            n_words = np.fromiter(map(len, texts), np.int64, len(texts))
            first = np.r_[0, np.cumsum(n_words + 1)]
            words = [word for text in texts for word in (*text, b"")]
            cover = np.zeros(len(words) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for block in held:
                phrases = block.value
                phrase, place = phrases.search(words)
                np.add.at(cover, place, 1)
                np.add.at(cover, place + phrases.lengths[phrase], -1)
                owner = np.searchsorted(first, place, "right") - 1
                for text, number in set(zip(owner.tolist(), phrase.tolist())):
                    found.setdefault(text, set()).update(phrases.items[number])
            hit = np.cumsum(cover)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
            spans: list[list[dict]] = [[] for _ in texts]
            for text, (a, b) in zip(np.searchsorted(first, edges[:, 0], "right") - 1, edges.tolist()):
                spans[text].append({"start": a - int(first[text]), "end": b - int(first[text])})
            n_hit = [sum(s["end"] - s["start"] for s in own) for own in spans]
            lists = [sorted(found.get(text, ())) for text in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(n_words), pa.array(n_hit, pa.int64()),
                 pa.array(map(len, lists), pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in lists], pa.string()),
                 pa.array([n > 0 and one_in * n >= total for n, total in zip(n_hit, n_words.tolist())], pa.bool_()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], schema.names)

    return map_batches(docs, searched, schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents: windows of 13 words, one word in 20."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
