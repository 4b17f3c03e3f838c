"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read back as the documents of the next. All but the last return the
columns they got:

1. language id: fills in missing languages; texts without any letter go.
2. line dedup: passages that stand in an earlier document, line for line, are deleted.
3. near-duplicates: one document of each group of near copies stays.
4. decontamination: documents with too much benchmark text go.
5. packing: the pieces of all remaining documents in sequences of 1,024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import decontamination, language_id, line_dedup, packing, simhash
from stayscope.llm.shared import fold_of, stored
from stayscope.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one, so that no operator's result replaces them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("present"), *others).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    own = {"doc_id", "text", "lang"} & set(docs.columns)
    return docs.select(*(F.col(name) if name in own else F.col("others")[name].alias(name) for name in columns))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter; a missing language is filled in from the text, where one could be learned."""
    found = language_id.identify(_set_aside(docs, "doc_id", "text", "lang"), fold_of(F.col("doc_id"), 3) == 1)
    known = F.col("lang_pred") != language_id.UNDETERMINED
    kept = found.filter(known | F.col("text").rlike(r"\p{L}"))
    return _restored(kept.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))), docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without later repeats of lines; n_chars follows the text."""
    cut = line_dedup.remove_repeated_lines(_set_aside(docs, "doc_id", "text"))
    return _restored(cut, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return _restored(simhash.keep_one_each(_set_aside(docs, "doc_id", "text")), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 belongs to benchmark passages."""
    items = read_table(spark, data_dir, "benchmark")
    found = decontamination.find_passages(_set_aside(docs, "doc_id", "text"), items)
    return _restored(found.filter("NOT contaminated"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack(docs, packing.tokenizer_definition())


STAGES = [
    ("language id", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
