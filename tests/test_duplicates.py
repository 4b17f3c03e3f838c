"""Flats under several ids, and components against a plain search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.operators.components import components
from stayscope.plans.duplicates import duplicate_flats


def test_components_of_chains_and_clusters(spark, tmp_path):
    rng = random.Random(1)
    order = list(range(100, 160))
    rng.shuffle(order)
    links = list(zip(order, order[1:])) + [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(50)] + [(99, 99)]
    least = {i: i for pair in links for i in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "c"))
    assert dict(map(tuple, found.collect())) == least
    assert components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "e")).count() == 0


def test_copies_of_listings_are_found(spark, small_dir, tmp_path):
    # made-up copies: each third listing advertised again, 80 m away, by another host with one more amenity
    listings = jobs.current_listing_table(spark, small_dir).dropna(subset=["bedrooms", "bathrooms", "beds", "property_type", "amenities"])
    copied = listings.where("id % 3 = 0 AND length(amenities) > 60").withColumns({
        "id": F.col("id") + 10**12, "latitude": F.col("latitude") + 0.0007,
        "amenities": F.regexp_replace("amenities", r"\\}$", ",Piano}")})
    both = listings.unionByName(copied).cache()
    found = duplicate_flats(both, both.select("id", F.col("id").alias("host_id")), str(tmp_path / "d")).cache()
    groups = {row.id: row for row in found.collect()}
    copies = [row.id for row in copied.collect()]
    assert len(copies) > 20 and all(groups[i].flat_id == groups[i - 10**12].flat_id for i in copies)
    assert len(groups) <= 2.2 * len(copies) and found.groupBy("flat_id").agg(F.count_distinct("part").alias("n")).where("n > 1").isEmpty()
