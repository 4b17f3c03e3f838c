"""Sampling sizes, key-hash draws and the strict search bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.operators import sampling
from stayscope.plans import search


def test_hash_thresholds():
    assert sampling.hash_threshold(0.1) == "1999999a"
    assert sampling.hash_threshold(0.8) == "cccccccd"
    assert sampling.hash_threshold(1.0) > "ffffffff"


def test_bernoulli_sample_sizes(spark, small_dir):
    for job, full, key in ((jobs.sample_listings, jobs.current_listing_table, "id"),
                           (jobs.sample_businesses, jobs.cleaned_businesses, "business_id")):
        n = full(spark, small_dir).count()
        drawn = job(spark, small_dir)
        k = drawn.count()
        assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 2
        assert drawn.select(key).distinct().count() == k
        assert drawn.subtract(full(spark, small_dir)).count() == 0
        assert sorted(map(tuple, job(spark, small_dir).collect())) == \
            sorted(map(tuple, drawn.collect()))


def test_sample_is_the_same_for_every_use(spark, small_dir):
    """Small partitions, merged differently for each set of columns, don't change who is drawn."""
    settings = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40000",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        drawn = jobs.sample_listings(spark, small_dir)
        ids = {r["id"] for r in drawn.select("id").collect()}
        assert ids and ids == {r["id"] for r in drawn.collect()}
        assert {r["id"] for r in jobs.feature_table_sampled(spark, small_dir).collect()} <= ids
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_search_bounds_are_strict(spark):
    cols = ("id latitude longitude bathrooms bedrooms beds review_scores_rating "
            "review_scores_location num_businesses_in_neighborhood num_crimes_in_neighborhood "
            "price avg_business_rating").split()
    schema = ("id long, latitude double, longitude double, bathrooms double, bedrooms double, "
              "beds double, review_scores_rating double, review_scores_location double, "
              "num_businesses_in_neighborhood long, num_crimes_in_neighborhood long, "
              "price double, avg_business_rating double")
    rows = [(1, 43.6, -79.4, 1.0, 1.0, 1.0, 100.0, 9.0, 3, 2500, 100.0, 4.5),   # rating = bound
            (2, 43.6, -79.4, 1.0, 1.0, 1.0, 95.0, 9.0, 3, 2500, 100.0, 4.5),    # inside
            (3, 43.6, -79.4, 1.0, 1.0, 1.0, 95.0, 9.0, 3, 2000, 100.0, 4.5),    # crimes = bound
            (4, 43.6, -79.4, 1.0, 1.0, 1.0, 95.0, None, 3, 2500, 100.0, 4.5),   # a NULL column
            (5, 43.6, -79.4, 1.0, 1.0, 1.0, 95.0, 9.0, 3, 2500, 1000.0, 4.5)]   # price cap
    table = spark.createDataFrame(rows, schema).select(*cols)
    assert [r["id"] for r in search.search_listings(table).collect()] == [2]
    searches = spark.createDataFrame(
        [(1, 2000.0, 2600.0, 4.0, 5.0, 90.0, 100.0), (2, None, None, None, None, None, None),
         (3, 3000.0, 100.0, None, None, None, None), (4, None, None, None, None, 95.0, None)],
        "search_id long, min_crimes double, max_crimes double, min_business_rating double, "
        "max_business_rating double, min_review_rating double, max_review_rating double")
    got = sorted((r["search_id"], r["id"]) for r in search.batch_search(table, searches).collect())
    assert got == [(1, 2), (2, 1), (2, 2), (2, 3), (4, 1)]
