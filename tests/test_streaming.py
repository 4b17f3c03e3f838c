"""Incremental jobs: several batches, repeats across batches, stop and restart.

Each test lands parts of a sample table as separate files, runs the job on
what has landed, lands the rest (including repeated rows) and restarts the
job from its checkpoint. The final result must equal the batch job's.
"""

from __future__ import annotations

import math
import operator
import os

import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans import cleaning
from stayscope.sources.tables import read_table
from stayscope.streaming.refresh import FeatureRefresh, upsert_deliveries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(v) for v in r))


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _incident_batches(spark, odd_dir, landing):
    incidents = read_table(spark, odd_dir, "incidents")
    years = sorted(r[0] for r in incidents.select(F.year("reporteddate")).distinct().collect())
    for y in years[: len(years) // 2]:
        _land(incidents.where(F.year("reporteddate") == y), landing, f"year={y}")
    later = [("year=%d" % y, incidents.where(F.year("reporteddate") == y)) for y in years[len(years) // 2:]]
    # client-side repeats: a sample of already landed rows arrives again
    later.append(("repeats", incidents.where(F.year("reporteddate") == years[0]).limit(200)))
    return incidents, later


def test_refresh_restart_and_replay(spark, odd_dir, tmp_path):
    root = str(tmp_path / "refresh")
    businesses = jobs.cleaned_businesses(spark, odd_dir)
    cleaned = cleaning.clean_listings(read_table(spark, odd_dir, "listings"))
    incidents = read_table(spark, odd_dir, "incidents")
    dates = sorted(r[0] for r in cleaned.select("last_scraped").distinct().collect())
    years = sorted(r[0] for r in incidents.select(F.year("reporteddate")).distinct().collect())
    batches = ([("L", str(d), cleaned.where(F.col("last_scraped") == d)) for d in reversed(dates)]
               + [("I", str(y), incidents.where(F.year("reporteddate") == y)) for y in years])
    batches = batches[::2] + batches[1::2]

    def apply(refresh, todo):
        for kind, key, df in todo:
            (refresh.add_listings if kind == "L" else refresh.add_incidents)(f"{kind}{key}", df)

    apply(FeatureRefresh(spark, root, businesses), batches[: len(batches) // 2])
    restarted = FeatureRefresh(spark, root, businesses)
    apply(restarted, batches)           # the first half is skipped, not applied twice
    expected = jobs.feature_table(spark, odd_dir)
    assert _rows(restarted.feature_table()) == _rows(expected)


def test_upsert_is_order_free_and_replay_safe(spark, odd_dir, tmp_path):
    cleaned = cleaning.clean_listings(read_table(spark, odd_dir, "listings"))
    dates = sorted(r[0] for r in cleaned.select("last_scraped").distinct().collect())
    deliveries = [(str(d), cleaned.where(F.col("last_scraped") == d)) for d in dates[::-1]]
    deliveries.append(deliveries[0])            # a replay of a delivered date
    result = upsert_deliveries(spark, str(tmp_path / "current"), deliveries)
    assert _rows(result) == _rows(cleaning.current_listings(cleaned))
    # in two calls, the second with a replay of the first's date
    for part in (deliveries[:1], deliveries):
        again = upsert_deliveries(spark, str(tmp_path / "in-two-calls"), part)
    assert _rows(again) == _rows(result)
