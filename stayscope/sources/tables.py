"""Reading the input tables from a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder
given by the caller. Parquet keeps the scan columnar: Catalyst prunes the
columns a job does not use and pushes its filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listing_lines", "listings", "businesses", "incidents", "price_requests",
          "search_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
