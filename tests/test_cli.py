"""The command-line runner: job discovery, listing and one run to Parquet."""

from __future__ import annotations

import duckdb

from stayscope.__main__ import main


def test_list_and_unknown_job(capsys):
    assert main(["list"]) == 0
    assert "feature_table" in capsys.readouterr().out
    assert main(["run", "no_such_job", "in", "out"]) == 2


def test_run_writes_parquet(spark, tiny_dir, tmp_path):
    out = tmp_path / "prices"
    assert main(["run", "listing_prices", tiny_dir, str(out)]) == 0
    rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert rows == spark.read.parquet(f"{tiny_dir}/listings.parquet").select(
        "id", "last_scraped").distinct().count()
