"""The corpus operators against brute force, exact round trips or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stayscope.llm import (
    decontamination,
    fm_index,
    gru,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    secret_scan,
    simhash,
    url_filter,
    vector_search,
    warc_derivatives,
)
from stayscope.llm.shared import fold_of

DOCUMENT = "doc_id long, text string, lang string"


def _sentence(rng, words, least=5, most=60):
    return " ".join(rng.choice(words) for _ in range(rng.randint(least, most)))


def _documents(spark, rows=60):
    """Made-up texts of two languages, with copies, nulls, repeated rows, blank, short and very long texts."""
    rng = random.Random(3)
    english = "the and of with that house river stone walk under green water".split()
    spanish = "el la de que casa río piedra verde agua pequeño mañana corazón".split()
    data = [(i, _sentence(rng, english if i % 2 else spanish), "en" if i % 2 else "es") for i in range(rows)]
    data += [(100, data[1][1], "en"), (101, data[1][1] + " again", "en"), (102, None, None), (103, "", "es"), (104, " \n\t", None),
             (105, "12 34!", "en"), (106, "House", None), (None, data[3][1], "en"), data[5], (107, _sentence(rng, english, 9000, 9000), "en")]
    return spark.createDataFrame(data, DOCUMENT)


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), None]


@pytest.fixture(scope="module")
def docs(spark):
    return _documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.mark.parametrize("dictionary", [200_000, 10])
def test_scores_match_counts(docs, dictionary):
    out = lm_scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False)), dictionary).collect()
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 7 != 2 for t in _tokens(r.text))
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((r.doc_id or -1, len(_tokens(r.text)), sum(counts[t] > 0 for t in _tokens(r.text)),
                       round(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in _tokens(r.text)), 6)) for r in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out) == expected
    assert {r.train_tokens for r in out} == {total}
    assert all(r.score <= 0 for r in out)


def test_model_beats_counts_on_held_out_texts(spark, small_dir):
    held = lm_scoring.document_scores(spark, small_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] * 0.97


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(1)
    gates, weights = rng.normal(size=(5, 3, 6)).astype("f4"), rng.normal(size=(2, 6)).astype("f4")
    keep = np.ones((5, 3), "f4")
    keep[2, 1] = 0

    def loss(g, w):
        return float((gru.forward(g, np.zeros((3, 2), "f4"), keep, w)[0].astype("f8") ** 2).sum() / 2)

    trace = []
    states, _ = gru.forward(gates, np.zeros((3, 2), "f4"), keep, weights, trace)
    by_gates, by_weights = gru.backward(states, keep, weights, trace)
    for table, grads, at in ((gates, by_gates, (1, 1, 4)), (gates, by_gates, (3, 2, 0)), (weights, by_weights, (1, 3))):
        step = np.zeros_like(table)
        step[at] = 1e-2
        pair = [(gates + s * step, weights) if table is gates else (gates, weights + s * step) for s in (1, -1)]
        assert grads[at] == pytest.approx((loss(*pair[0]) - loss(*pair[1])) / 2e-2, abs=2e-2)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=8) * rng.choice([1, 5, 40])).round().astype(int).tolist()) for i in range(400)]
    vectors += [(400, [0] * 8), (401, vectors[7][1]), (402, vectors[7][1]), (403, None), (404, [1, None]), (None, [1] * 8), (405, [3, 4])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    usable = {i: np.array(v + [0] * (8 - len(v))) for i, v in vectors if i is not None and v and None not in v}
    expected = {(q, r + 1, i, int(s)) for q, v in usable.items() if q % 20 == 0 for r, (s, i) in enumerate(sorted(
        ((v @ w, i) for i, w in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:20])}
    old, vector_search.BUCKET = vector_search.BUCKET, 64
    try:
        got = vector_search.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    finally:
        vector_search.BUCKET = old
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 5, 300)
    phrases = np.array([[*text[i:i + 3], 0] if i % 2 else text[i:i + 4] for i in range(0, 200, 7)])
    lengths = np.array([3 if i % 2 else 4 for i in range(0, 200, 7)])
    found = set(zip(*(x.tolist() for x in fm_index.FMIndex(text, 5).find(phrases, lengths))))
    assert found == {(p, i) for p, n in enumerate(lengths) for i in range(len(text) - n + 1)
                     if (text[i:i + n] == phrases[p, :n]).all()}


def test_passages_are_found(spark, docs, empty):
    item = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"A b {item.upper()}; c", None), (2, " ".join(f"w{i}" for i in range(12)), None), (3, "x y-z", None),
            (4, item + " q" * 400, None), (5, None, None)]
    items = spark.createDataFrame([(7, item), (10, "Y z"), (8, None), (None, "x"), (9, "...")], "item_id long, text string")
    table = spark.createDataFrame(rows, DOCUMENT).withColumn("n_hit", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.find_passages(table, items).collect()}
    assert got == {1: (23, 20, 1, True), 2: (12, 0, 0, False), 3: (3, 2, 1, True), 4: (420, 20, 1, False), 5: (0, 0, 0, False)}
    assert decontamination.find_passages(docs, items.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_passages(empty, items).count() == 0


def test_languages_of_held_out_texts(docs, empty):
    out = language_id.identify(docs, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))).collect()
    assert len(out) == docs.count()
    assert all(0 <= r.score <= 1 for r in out)
    assert {r.lang_pred for r in out if r.doc_id in (102, 103, 104, 105)} == {"und"}
    held = [r for r in out if r.held_out and r.doc_id < 100]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.9
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(True)).collect()} == {"und"}
    assert language_id.identify(empty, F.lit(False)).count() == 0


def test_secrets_are_found(spark, empty):
    # Made-up credentials: random characters and a known form's prefix.
    rng = random.Random(4)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(60)]
    rows = [(i, f"see {key} here", None) for i, key in enumerate(keys)]
    rows += [(100, "Api_Key = 'abc.def' token: xy é password=hunter22", None), (101, "AKIA" + "Z9" * 8 + " " + "0af" * 8, None),
             (102, None, None), (103, "supercalifragilisticexpialidocious " * 30, None)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert sum(got[i].spans == "random:4:44" for i in range(60)) > 45
    assert (got[100].n_assign, got[100].spans) == (2, "assign:0:18,assign:32:49")
    assert (got[101].n_access, got[101].n_hex, got[101].spans) == (1, 1, "access:0:20,hex:21:45")
    assert got[102].spans == got[103].spans == ""
    assert secret_scan.find_secrets(empty).count() == 0


def test_copies_of_a_string_do_not_move_the_bar(spark):
    # Made-up credentials: random characters, one of them copied thousands of times.
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(500)]
    copied = {half: next(k for k in keys if (secret_scan.randomness(k)[1] >= 0.5) == half
                         and secret_scan.randomness(k)[1] > 0.3) for half in (True, False)}
    ordinary = [f"Aaaaaaaaa1Bbbbbbb{i:04d}" + "a" * 5 for i in range(4000)]
    for key in copied.values():
        rows = [(i, word, None) for i, word in enumerate(ordinary + keys)] + [(9000, " ".join([key] * 5000), None)]
        got = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
        assert sum(got[i] != "" for i in range(4000)) < 40
        assert sum(got[4000 + i] != "" for i in range(500)) > 450


def test_a_lone_secret_takes_the_bar_of_other_lengths(spark):
    # Made-up credentials: random characters.
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(600)]
    lone = next(k for k in ("".join(rng.choices(letters, k=40)) for _ in range(99)) if 0.2 < secret_scan.randomness(k)[1] < 0.5)
    rows = [(i, key, None) for i, key in enumerate([*keys, lone, "Aa1" * 12])]
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert (got[600], got[601]) == ("random:0:40", "")


def test_url_rules_and_reputation(spark):
    urls = ["http://a.example.com/en/1?x", "HTTPS://WWW.Example.com/en/", "http://example.com/de/", "http://x.net/es/1#a",
            "http://xnet/es/", "no url", None, "http://b.com", "http://bad.co.uk?u=/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2][2:] == ("com/", "allow") and got[3] == ("x.net", "/es/1", "net/es/", "block")
    assert got[4][2] is None and got[5][:3] == got[6][:3] == ("", "", None) and got[7] == ("b.com", "", None, got[7][3])
    assert got[8][:2] == ("bad.co.uk", "") and len(got) == 9
    outcomes = spark.createDataFrame([("bad.org", 1)] * 40 + [("good.org", 0)] * 40 + [("new.org", None), ("sub.bad.org", None)],
                                     "host string, outcome long")
    share = {r.host: r for r in url_filter.host_reputations(outcomes).collect()}
    assert share["bad.org"].blocked_at_least > 0.5 > share["good.org"].blocked_share
    assert share["sub.bad.org"].blocked_share > share["new.org"].blocked_share
    assert url_filter.judge_urls(pages.limit(0), url_filter.RULES).count() == 0


def test_hosts_of_one_suffix_are_judged_apart(spark):
    # made-up urls: a bad and a good host of one domain, one odd page on a good host, and a host without labels
    urls = [f"http://big-casino.example.org/{i}" for i in range(30)] + [f"http://news.example.org/{i}" for i in range(30)]
    urls += ["http://news.example.org/casino/", "http://other.dev/"]
    pages = spark.createDataFrame([(i, url, 7) for i, url in enumerate(urls)], "page_id long, url string, outcome int")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == set(range(30)) and len(got) == 62
    mine = url_filter.judge_urls(pages, {}, F.when(F.col("url").contains("news"), 1).when(F.col("url").contains("big"), 0))
    assert {r.host for r in mine.filter("verdict = 'block'").collect()} == {"news.example.org"}


def _print(text):
    words = _tokens(text)[:-1]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [8192, 3])
def test_groups_equal_all_pairs(docs, empty, block):
    rows = docs.collect()
    prints = [_print(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    least = {g: min((r.doc_id for r, own in zip(rows, group) if own == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((r.doc_id or -1, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    old, simhash.BLOCK = simhash.BLOCK, block
    try:
        got = simhash.near_duplicates(docs).collect()
    finally:
        simhash.BLOCK = old
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in got) == expected
    if block == 3:
        assert simhash.keep_one_each(docs).count() == len(set(group))
        assert simhash.near_duplicates(empty).count() == 0


def test_packing_is_exact_and_tight(docs, empty):
    from tokenizers import Tokenizer
    definition = packing.tokenizer_definition()
    reference = Tokenizer.from_str(definition)
    encoder = packing.byte_encoder(definition)
    for text in ("", "  a  \n\n b\t\tc ", "don't 'tis ''s ½5 x²", "<|endoftext|> a", "b  <|endoftext|><|endoftext|>\n\nc <|endoftext", "日本語 テキスト　x", "é _a_ 1_000", "a" * 3000):
        assert encoder.encode_to_numpy(text, allowed_special="all").tolist() == reference.encode(text, add_special_tokens=False).ids
    out = packing.pack(docs, definition).collect()
    lengths = Counter()
    for r in out:
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 1024 and len(lengths) <= sum(lengths.values()) / 1024 + 2
    for sequence in lengths:
        at = 0
        for r in sorted((r for r in out if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
    assert sum(r.piece == 0 for r in out) == docs.count()
    assert sum(r.length for r in out if r.doc_id == 107) == len(reference.encode(docs.filter("doc_id = 107").first().text).ids) + 1
    assert packing.pack(empty, definition).count() == 0


def test_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    definition = packing.tokenizer_definition()
    texts = [" " * 1_000_000 + "x", "a" + "\n" * 1_200_000 + "<|endoftext|>", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids_crc32 for r in packing.tokenized_pieces(docs, definition, 2_000_000).collect()}
    reference = Tokenizer.from_str(definition)
    assert got == {i: zlib.crc32(np.array([*reference.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes())
                   for i, text in enumerate(texts)}


def test_added_tokens_in_a_text_keep_their_ids(spark):
    pieces = packing.tokenized_pieces(spark.createDataFrame([(1, "<|endoftext|> a", None)], DOCUMENT), packing.tokenizer_definition())
    assert [(r.length, r.ids_crc32) for r in pieces.collect()] == [(3, zlib.crc32(np.array([50256, 257, 2], "<u4").tobytes()))]


def test_derived_records_refer_to_their_source(spark, tmp_path):
    body = "<title>T &amp; t</title><script>no</script><p>One<br>two <a href='/x'>é</a>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: s\r\n\r\n" + body
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n"
    rows = [(1, head % (b"response", len(http)) + http + b"\r\n\r\n"), (2, head % (b"request", 0)), (3, None), (4, b"")]
    out = warc_derivatives.derive_records(spark.createDataFrame(rows, "source_id long, record binary"))
    metadata, text = (bytes(r.record) for r in out.orderBy(F.desc("record_type")).collect())
    assert text.endswith("T & t\nOne\ntwo é\r\n\r\n".encode()) and b"WARC-Refers-To: <urn:uuid:1>" in text
    for line in (b"source-server: s", b"source-payload-digest: " + warc_derivatives.digest(body).encode(), b"outlink: /x", b"title: T & t"):
        assert line in metadata.split(b"\r\n")
    warc_derivatives.write_records(out.coalesce(1), str(tmp_path / "w"))
    written = spark.read.format("binaryFile").load(str(tmp_path / "w")).first().content
    import gzip
    assert sorted(gzip.decompress(written)) == sorted(metadata + text)


def test_later_repeats_of_lines_go(spark, empty):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\n\nc\ny"), (3, "b\nq\nb"), (4, "a\nb\nc"), (5, None), (6, "z\nz\nz"), (7, ""), (None, "k\nl"), (8, "k\nl\nm")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_lines": F.lit("clash"), "removed_runs": F.lit("own"), "removed_id": F.lit(1)})
    cut = line_dedup.remove_repeated_lines(docs, words=2)
    assert cut.filter("removed_runs = 'own' AND removed_id = 1").count() == len(rows)
    got = {r.doc_id: r.text for r in cut.collect()}
    assert got == {1: "a\nb\nc", 2: "x\ny", 3: "b\nq\nb", 4: "", 5: None, 6: "z", 7: "", None: "k\nl", 8: "m"}
    assert line_dedup.remove_repeated_lines(empty.select("doc_id", "text")).count() == 0


def test_lines_equal_a_plain_search_for_repeated_pairs(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 12)))) for i in range(150)]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            gone |= {at, at + 1} if pair in seen else set()
            seen.add(pair)
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs, words=2).collect()} == expected


def test_repeated_passages_go_whole_and_nothing_else(spark):
    # Made-up lines of one to nine words; every second text holds a passage of an earlier one.
    rng, words, texts = random.Random(9), 12, []
    for i in range(240):
        lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 9))]
        if i % 2:
            source = texts[rng.randrange(i)]
            at = rng.randint(0, len(source))
            lines[1:1] = source[at:at + rng.randint(1, 7)]
        texts.append(lines)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs, words).collect()}
    earlier, shortened = set(), 0
    for i, lines in enumerate(texts):
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
        repeated = [(a, b) for a, b in runs if tuple(lines[a:b]) in earlier]
        sure = {at for a, b in repeated if len(" ".join(lines[a:b]).split()) >= words for at in range(a, b)}
        kept = [line for at, line in enumerate(lines) if at not in sure]
        assert got[i] == "\n".join(kept), i
        shortened += len(sure) > 0
        earlier |= {tuple(lines[a:b]) for a, b in runs}
    assert shortened > 20


def test_one_of_each_group_keeps_its_columns(spark):
    docs = spark.createDataFrame([(i, f"some words {i // 2} of a text", "own") for i in range(6)], "doc_id long, text string, row_a string")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and {(r.doc_id, r.row_a) for r in kept.collect()} <= {(i, "own") for i in (0, 2, 4)}


def test_later_repeats_of_a_long_line_go(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, f"{short}\ne"), (5, short), (6, f"{long}\nb"), (7, f"{long} x")]
    got = dict(map(tuple, line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
                   .select("doc_id", "text").collect()))
    assert got == {1: rows[0][1], 2: "c\nd", 3: "", 4: rows[3][1], 5: short, 6: "", 7: f"{long} x"}


def test_lettered_documents_stay_without_a_known_language(spark, docs, data_root):
    import corpus_pipeline
    lettered = {r.doc_id for r in docs.collect() if re.search(r"[^\W\d_]", r.text or "")}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    held_out = docs.withColumn("lang", F.when(fold_of(F.col("doc_id"), 3) == 1, F.col("lang")))
    for table in (unlabelled, held_out):
        got = corpus_pipeline.identify_languages(spark, table, data_root).collect()
        assert {r.doc_id for r in got} == lettered and {r.lang for r in got} <= {None, "en", "es"}


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(80).withColumn("score", F.lit("kept"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir)
        assert out.columns == docs.columns and out.filter("score != 'kept'").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("piece = 0").count() == 80
