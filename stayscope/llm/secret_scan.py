"""Secrets in texts: known forms, and strings that look random.

Strings of 20 or more encoded characters are tested for randomness within the
encoding they seem to have: are all its characters equally frequent
(chi-squared), are runs above and below the middle as long as by chance, and do
neighbours not depend on each other (serial correlation)? A random string's
combined p-value is uniform, an ordinary word's is near 0. So the upper half of
the p-values, counted over the distinct strings of each encoding and length, says how
many are random, and how many below any bar aren't: the bar is the
lowest that keeps false discoveries to a given share.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.shared import map_batches, small_batches, stored
from stayscope.sources.tables import read_table

#: Known forms: pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
KEYWORD = re.compile("pass|secret|token|api", re.IGNORECASE | re.ASCII)
#: The kind of span found by the randomness tests.
RANDOM = "random"
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}")
ENCODINGS = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "small": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "capital": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}.items()}
FALSE_SHARE = 0.05
BINS = 50
CHUNK_BYTES = 8_000_000


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str) -> tuple[str, float]:
    """The smallest encoding that has all the characters, and the combined p-value of the three tests."""
    used = set(string)
    name = next(name for name, codes in ENCODINGS.items() if used <= codes.keys())
    size = 64 if name == "base64" else len(ENCODINGS[name])
    codes = np.array([ENCODINGS[name][c] for c in string], np.float64)
    n = len(codes)
    # Chi-squared against equal frequencies, as a normal value by the cube-root rule.
    statistic = float((np.unique(codes, return_counts=True)[1] ** 2).sum()) * size / n - n
    free = size - 1
    uniform = _tail(((max(statistic, 0) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = codes >= size / 2
    ups = int(high.sum())
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = codes - codes.mean()
    serial = float((centred[1:] * centred[:-1]).sum()) / max(float((centred ** 2).sum()), 1e-9)
    least = min(uniform, 2 * _tail(abs(runs - expected) / spread), 2 * _tail(abs(serial + 1 / n) * math.sqrt(n)))
    return name, 1 - (1 - min(least, 1.0)) ** 3  # the least of three uniform values


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the known forms, by start, then in their listed order."""
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind != "assign" or KEYWORD.search(text):
            spans += [(kind, *match.span()) for match in pattern.finditer(text)
                      if len(match[group]) >= least]
    return sorted(spans, key=lambda span: span[1])


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _lowest(counts: np.ndarray, false_share: float) -> np.ndarray:
    """The bins from which on at most so large a share of the counted strings isn't random."""
    above = counts[::-1].cumsum()[::-1]
    false = above - _random(counts) * np.arange(BINS, 0, -1) / BINS + 1  # one more, as few strings prove little
    return np.flatnonzero((above > 0) & (false <= false_share * above))


def _random(counts: np.ndarray) -> float:
    """How many of the counted strings are random: twice those in the upper half."""
    return 2 * counts[BINS // 2:].sum()


def bars(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[str, float]:
    """The lowest p-value that counts as random, for each stratum of encoding and length.

    ``tested``: (stratum, string, p) of every string in the corpus, ``string``
    being its hash; copies count once. A stratum with few random strings may
    take the bar of its encoding's other lengths, or of all strings where these
    have few as well. It is raised until the stratum's own strings above it may be
    random or are a chance few. Without any bar, nothing in a stratum counts as random.
    """
    cell = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    distinct = tested.select("stratum", "string", cell.alias("bin")).distinct()
    table: dict[str, np.ndarray] = {}
    for row in distinct.groupBy("stratum", "bin").count().collect():
        table.setdefault(row.stratum, np.zeros(BINS))[row.bin] = row["count"]
    encodings: dict[str, np.ndarray] = {}
    for stratum, counts in table.items():
        encoding = stratum.split("/")[0]
        encodings[encoding] = encodings.get(encoding, 0) + counts
    everything = sum(encodings.values())
    enough = 1 / false_share ** 2  # with fewer, chance alone moves the estimate by more than the share
    out = {}
    for stratum, counts in table.items():
        found = list(_lowest(counts, false_share)[:1])
        if _random(counts) < enough:
            near = encodings[stratum.split("/")[0]]
            lent = _lowest(near if _random(near) >= enough else everything, false_share)[:1]
            above = counts[::-1].cumsum()[::-1]
            surplus = above - _random(counts) * np.arange(BINS, 0, -1) / BINS
            fits = np.flatnonzero(surplus <= false_share * above + 2 * np.sqrt(above))
            # What lies in the lowest bin looks ordinary, unless its own stratum says otherwise.
            found += [fits[fits >= max(bar, 1)][0] for bar in lent if (fits >= max(bar, 1)).any()]
        if found:
            out[stratum] = int(min(found)) / BINS
    return out


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): the secrets in each text.

    ``spans`` lists kind:start:end of known forms and random-looking strings
    that don't overlap one, by start, in characters. A null text is empty.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            rows = []
            for text in batch["text"].to_pylist():
                base = known_forms(text or "")
                tested = []
                for match in CANDIDATE.finditer(text or ""):
                    start, end = match.span()
                    if not any(a < end and start < b for _, a, b in base):
                        encoding, p = randomness(match[0])
                        tested.append({"start": start, "end": end, "p": p,
                                       "string": int.from_bytes(xxhash.xxh64_digest(match[0]), "big", signed=True),
                                       "stratum": f"{encoding}/{min(7, (end - start).bit_length())}"})
                kinds = [kind for kind, _, _ in base]
                written = _written(base)
                rows.append((*map(kinds.count, FORMS), hashlib.sha256(written.encode()).hexdigest(),
                             [{"kind": k, "start": a, "end": b} for k, a, b in base], tested))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types))], names)

    span = [("start", pa.int64()), ("end", pa.int64())]
    types = [*[pa.int64()] * 3, pa.string(), pa.list_(pa.struct([("kind", pa.string()), *span])),
             pa.list_(pa.struct([*span, ("p", pa.float64()), ("string", pa.int64()), ("stratum", pa.string())]))]
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "base", "tested"]
    rows = stored(map_batches(
        docs.select("doc_id", "text"), scanned,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
        "base_sha256 string, base array<struct<kind:string,start:long,end:long>>, "
        "tested array<struct<start:long,end:long,p:double,string:long,stratum:string>>"), "secret-scan")
    found = bars(rows.select(F.inline("tested")).select("stratum", "string", "p"), false_share)
    bar = F.create_map(*[F.lit(x) for pair in found.items() for x in pair]) if found else None
    order = {kind: i for i, kind in enumerate([*FORMS, RANDOM])}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    random = F.transform(
        F.filter("tested", lambda t: t["p"] >= F.coalesce(bar[t["stratum"]], F.lit(2.0)) if found else F.lit(False)),
        lambda t: F.struct(F.lit(RANDOM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    spans = F.array_sort(F.transform(F.concat("base", random), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))
