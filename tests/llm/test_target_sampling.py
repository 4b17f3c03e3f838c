"""Hashed word runs against zlib, and the draw against a brute-force version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayscope.llm.target_sampling import resample, run_crcs


def _features(text, longest):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _brute(rows, target, longest, buckets, least_words, percent, seed):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    raw, wanted = (Counter(bucket(f) for text in texts for f in _features(text, longest)[1])
                   for texts in ([text for _, text in rows], target))
    s, t = sum(raw.values()), sum(wanted.values())
    found = []
    for doc_id, text in rows:
        n_words, features = _features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((raw[b] + 1) * (t + buckets))))
                 for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        found.append([doc_id, n_words, len(features), weight, score, None])
    drawn = sorted((r for r in found if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(drawn[:percent * len(drawn) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, found))


def test_crc_of_each_run():
    rng = random.Random(2)
    words = [bytes(rng.choices(b"abcxyz09\xc3\xa9", k=rng.choice([1, 2, 7, 300]))) for _ in range(50)]
    for n, crcs in enumerate(run_crcs(words, 4), 1):
        assert crcs.tolist() == [zlib.crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
    assert run_crcs([], 3) == [] and len(run_crcs(words[:2], 3)) == 2


@pytest.mark.parametrize("longest,buckets,least_words,percent", [(1, 10_000, 20, 10), (3, 50, 2, 37), (2, 7, 0, 100)])
def test_draw_equals_brute_force(spark, longest, buckets, least_words, percent):
    rng = random.Random(longest)
    words = "House river STONE walk été 日本 x1 don't under-water green".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, " \n-\t"), (403, " ".join(rng.choices(words, k=50_000))), (404, rows[3][1])]
    target = [rows[0][1], "river stone " * 30, None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own")).repartition(4)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, least_words, percent)
    assert sorted(map(tuple, found.collect())) == _brute(rows, target, longest, buckets, least_words, percent, 2024)


def test_repeated_and_empty_rows(spark):
    rows = [(1, "one two three")] * 4 + [(None, "one two three")]
    docs, empty = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    found = resample(docs, empty, least_words=1, percent=100).collect()
    assert sorted(row["rank"] for row in found) == [1, 2, 3, 4, 5]
    assert resample(empty, docs).count() == 0
