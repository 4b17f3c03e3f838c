"""Sampling and splitting of tables.

Two kinds are offered:

* Bernoulli draws: each row is kept or not by a seeded 64-bit hash of its key.
* Key-hash draws: a row is kept when the first eight hexadecimal digits of
  ``md5('<seed>:<key>')`` fall below a threshold, which other engines can repeat.

Either choice depends on the key alone, so it is the same for every use of a
sample in a plan, whatever its columns, partitions or recomputed tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_threshold(fraction: float) -> str:
    """Eight lower-case hex digits: keys hashing below it make up ``fraction``; for 1, a text above all."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bound = math.ceil(fraction * 2**32)
    return format(bound, "08x") if bound < 2**32 else "g"


def key_hash(key: Column | str, seed: int) -> Column:
    """First eight hex digits of ``md5('<seed>:<key>')``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Rows whose key hash falls below the threshold for ``fraction``."""
    return df.where(key_hash(key, seed) < hash_threshold(fraction))


def hash_split(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 11,
               part_col: str = "part") -> DataFrame:
    """Label every row 'train' or 'test' by its key hash."""
    part = F.when(key_hash(key, seed) < hash_threshold(train_fraction), F.lit("train")) \
        .otherwise(F.lit("test"))
    return df.withColumn(part_col, part)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Each row with a chance of ``fraction``, decided by its key; a null key counts as one key."""
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**53)) / float(2**53)
    return df.where(chance < fraction)
