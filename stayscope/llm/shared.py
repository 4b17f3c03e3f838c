"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import stayscope

from stayscope.session import checkpoint_root

#: ASCII capitals to small letters; other letters stay as they are.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: As above, with every ASCII character but letters and digits made a space.
ALPHANUMERIC = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in ASCII_LOWER)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: what follows survives lost executors without computing
    the rows again, and every reader sees the same rows.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _send_package(context: SparkContext) -> None:
    """Gives the executors this package, which the functions below run there."""
    root = os.path.dirname(stayscope.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="stayscope-"), "stayscope_package.zip")
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    out.write(file, os.path.relpath(file, os.path.dirname(root)))
    context.addPyFile(path)


def with_fields(df: DataFrame, ddl: str) -> tuple[list[str], StructType]:
    """The columns of ``df`` that no new field replaces, and the schema of these with the new fields."""
    new = StructType.fromDDL(ddl).fields
    taken = {field.name.lower() for field in new}
    kept = [field for field in df.schema if field.name.lower() not in taken]
    return [field.name for field in kept], StructType([*kept, *new])


def free_name(df: DataFrame, name: str) -> str:
    """The name, or a longer one if ``df`` has a column of it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package at hand on every executor."""
    _send_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's text, modulo the number of folds; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a batch's text column."""
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  limit: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of one hold ``limit`` bytes at most, or are one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held + length > limit and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if len(lengths) > start:
            yield batch.slice(start)
