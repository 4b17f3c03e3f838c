"""SentencePiece encoding from a prefix table, and decoding.

Byte-pair merging leaves every prefix of a text with one last token. A prefix's
last token is the vocabulary match ending there that is compatible with the
last token of what stands before it: merging both together keeps them apart. An
automaton gives the matches, so a table of last tokens fills up from left to
right, and the tokens of the whole text are read from its end backwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.shared import map_batches, small_batches, with_fields
from stayscope.sources.tables import read_table

SPACE = "▁"
CHUNK_BYTES = 4_000_000
#: Stretches of text and pairs of tokens that a worker remembers at most; it starts afresh beyond.
REMEMBERED = 400_000


class PieceEncoder:
    """Encodes as a SentencePiece model of merge type with byte fallback does."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.get_piece_size())
        pieces = self.library.id_to_piece(list(numbers))
        self.bytes_of = [piece.replace(SPACE, " ").encode() for piece in pieces]
        self.byte_ids = [0] * 256
        self.ids, self.scores = {}, {}
        for number, piece in zip(numbers, pieces):
            if self.library.is_byte(number):
                value = int(piece[3:-1], 16)
                self.byte_ids[value], self.bytes_of[number] = number, bytes([value])
            elif self.library.is_control(number):
                self.bytes_of[number] = b""
            elif self.library.is_unknown(number):
                self.bytes_of[number] = " ⁇ ".encode()
            else:
                self.ids[piece], self.scores[piece] = number, self.library.get_score(number)
        self.stretches = re.compile(self._stretch_pattern()).findall
        self.merges = {piece: self._merges_of(piece) for piece in self.ids}
        self.automaton = ahocorasick.Automaton()
        for piece, merges in self.merges.items():
            if 0 < len(merges) == len(piece) - 1:  # else a single character, or never made by merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _stretch_pattern(self) -> str:
        """Matches the stretches of a text that no piece reaches out of, so that each is encoded by itself."""
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(b == SPACE != a or "\n" in (a, b) or a != SPACE and a.isalpha() > b.isalpha() for a, b in pairs):
            return r"[\s\S]+"
        marks = re.escape("".join({c for pair in pairs for c in pair if not c.isalpha()} - {SPACE}))
        # Words, marks with what follows them, spaces before a line break or the end, and line breaks.
        return f"{SPACE}*[^{SPACE}\n{marks}]+|{SPACE}*[{marks}][^{SPACE}\n]*|{SPACE}+|\n"

    def _merges_of(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges inside a piece in order: score, then the first and the last symbol after it."""
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            score, at = max((self.scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == float("-inf"):
                break
            symbols[-at:2 - at] = [symbols[-at] + symbols[1 - at]]
            merges.append((score, symbols[0], symbols[-1]))
        return merges

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never joins symbols across their border."""
        ours, theirs = self.merges.get(left, []), self.merges.get(right, [])
        i = j = 0
        a, b = left[-1], right[0]
        while True:
            across = self.scores.get(a + b)
            own = ours[i][0] if i < len(ours) else None
            other = theirs[j][0] if j < len(theirs) else None
            if across is not None and (own is None or across > own) and (other is None or across >= other):
                return False  # the leftmost of equal scores goes first
            if own is not None and (other is None or own >= other):
                a, i = ours[i][2], i + 1
            elif other is not None:
                b, j = theirs[j][1], j + 1
            else:
                return True

    def _ids_of(self, stretch: str) -> list[int]:
        # Where no longer piece fits, the last token is the character itself.
        last: list[str | None] = [None] * (len(stretch) + 1)
        compatible = self.compatible
        for end, piece in self.automaton.iter(stretch):
            if last[end + 1]:
                continue  # a prefix has one last token
            start = end + 1 - len(piece)
            if start:
                pair = last[start] or stretch[start - 1], piece
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= REMEMBERED:
                        compatible.clear()
                    fits = compatible[pair] = self._stay_apart(*pair)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, end = [], len(stretch)
        while end:
            piece = last[end] or stretch[end - 1]
            number = self.ids.get(piece)
            if number is None:
                ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(number)
            end -= len(piece)
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end ids."""
        ids: list[int] = []
        known = self.known
        for stretch in self.stretches(self.library.normalize(text)):
            found = known.get(stretch)
            if found is None:
                found = tuple(self._ids_of(stretch))
                if len(stretch) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[stretch] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space that encoding puts in front is taken off."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model; a worker keeps it from one task to the next."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``docs`` with the ids of its text and the text decoded from them.

    ``model``: the content of a SentencePiece model file of merge type. Adds
    ids and decoded, replacing columns of these names. A null text is an empty
    one, which has no ids. Rows are encoded one by one, so repeated rows and
    extra columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept, schema = with_fields(docs, "ids array<int>, decoded string")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in small_batches(batches, "text", CHUNK_BYTES):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(ids, pa.list_(pa.int32())),
                 pa.array(map(encoder.decode, ids), pa.string())], schema.names)

    return map_batches(docs, encoded, schema)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_model())
    listed = F.array_join(F.transform("ids", lambda number: number.cast("string")), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
