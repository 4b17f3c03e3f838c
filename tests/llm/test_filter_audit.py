"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from stayscope.llm.filter_audit import audit_filters, bit_counts


def test_bit_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 10, 1000, 4097):
        words = rng.integers(0, 2**32, size, dtype=np.uint32)
        assert bit_counts(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]


def _failures(doc_id, text, ids_of):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
              "E": doc_id is not None and any(other < doc_id for other in ids_of[text])}
    return {name for name, fails in failed.items() if fails}


def _brute(rows, labels):
    ids_of, found = {}, {}
    for doc_id, text, _ in rows:
        ids_of.setdefault(text or "", set()).update({doc_id} - {None})
    docs = [(part or "", _failures(doc_id, text or "", ids_of), *labels.get(doc_id, (0, 0))) for doc_id, text, part in rows]
    for part in {d[0] for d in docs}:
        own, shapley = [d for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                fails = sum(name in d[1] for d in own)
                found[part, order, step] = [len(left), len(gone), fails - len(gone), sum(d[1] == {name} for d in own),
                                            sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone), name]
        for key in found:
            if key[0] == part:
                found[key][-1] = shapley[found[key][-1]]
    return {key: tuple(row) for key, row in found.items()}


def test_every_order_equals_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(200):
        text = " ".join(rng.choices(words[:rng.choice([20, 400])], k=rng.choice([5, 199, 200, 260])))
        text = text.upper() if rng.random() < 0.3 else text
        rows.append((i, text + rng.choice(["", "", " #", "　é"]), rng.choice(["web", "books", None, ""])))
    rows += [(300 + i, rows[i % 7][1], "web") for i in range(60)]  # copies
    rows += [(400, None, "web"), (401, "", "books"), (402, "word " * 30_000, "long"), rows[5], (None, rows[6][1], "web")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 350, 2)}
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, part string, failed int").repartition(5)
    marks = spark.createDataFrame([(i, *both) for i, both in labels.items()] + [(None, 1, 1), (0, 0, 0)],
                                  "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert found == _brute(rows, labels)
    assert len(found) == 600 * 4
    assert audit_filters(docs.limit(0), marks).count() == 0
