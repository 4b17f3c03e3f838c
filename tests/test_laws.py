"""Laws of jobs whose exact output is open: approximate profile, sampled feature table."""

from __future__ import annotations

from pyspark.sql import functions as F

from stayscope import jobs


def test_approximate_profile_is_close(spark, small_dir):
    exact = {r["feature"]: r for r in jobs.feature_profile(spark, small_dir).collect()}
    approx = {r["feature"]: r for r in jobs.approx_feature_profile(spark, small_dir).collect()}
    assert set(exact) == set(approx) and len(exact) == 9
    for name, row in exact.items():
        other = approx[name]
        assert other["max_value"] == row["max_value"] and other["rows"] == row["rows"]
        n = row["distinct_values"]
        bound = 2 if n < 40 else 0.05 * n
        assert abs(other["distinct_values"] - n) <= bound


def test_sampled_feature_table_keeps_incident_counts(spark, small_dir):
    full = jobs.feature_table_left(spark, small_dir).select(
        "id", F.col("num_crimes_in_neighborhood").alias("all_crimes"),
        F.col("num_businesses_in_neighborhood").alias("all_businesses"))
    sampled = jobs.feature_table_sampled(spark, small_dir)
    rows = sampled.join(full, "id", "left").collect()
    assert rows, "the sample should keep some listings"
    for r in rows:
        # incidents are not sampled; businesses are, and counts are not scaled back
        assert r["num_crimes_in_neighborhood"] == r["all_crimes"]
        assert 0 < r["num_businesses_in_neighborhood"] <= r["all_businesses"]
    assert sampled.count() == sampled.select("id").distinct().count()


def test_hash_sampled_is_a_subset(spark, small_dir):
    full = {r["id"]: r for r in jobs.feature_table_left(spark, small_dir).collect()}
    for r in jobs.feature_table_hash_sampled(spark, small_dir).collect():
        assert r["num_crimes_in_neighborhood"] == full[r["id"]]["num_crimes_in_neighborhood"]
        assert r["num_businesses_in_neighborhood"] <= full[r["id"]]["num_businesses_in_neighborhood"]
