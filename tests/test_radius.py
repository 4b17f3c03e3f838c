"""The grid radius join against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stayscope.functions.geo import haversine_km
from stayscope.operators.radius import radius_join, radius_sums, within_of_point
from stayscope.plans import features, recent


def _brute(left, right, km):
    pairs = left.alias("l").crossJoin(right.alias("r"))
    d = haversine_km("l.latitude", "l.longitude", "r.latitude", "r.longitude")
    return {(r[0], r[1]) for r in pairs.where(d <= km).select("l.lid", "r.rid").collect()}


def _points(n, seed, lat_range, lon_range):
    rng = random.Random(seed)
    return [(i, rng.uniform(*lat_range), rng.uniform(*lon_range)) for i in range(n)]


@pytest.mark.parametrize("lat_range, lon_range, km", [
    ((43.55, 43.75), (-79.6, -79.2), 2.0),     # one city
    ((-0.05, 0.05), (179.95, 180.0), 2.0),     # across the antimeridian (with the next case)
    ((89.9, 90.0), (-180.0, 180.0), 2.0),      # around the north pole
    ((-90.0, -89.95), (-180.0, 180.0), 5.0),   # around the south pole
    ((59.9, 60.1), (10.0, 10.3), 0.5),         # small radius at high latitude
])
def test_radius_join_equals_brute_force(spark, lat_range, lon_range, km):
    left_rows = _points(300, 1, lat_range, lon_range)
    right_rows = _points(400, 2, lat_range, lon_range)
    if lon_range == (179.95, 180.0):
        right_rows = [(i, lat, lon - 360.0 if i % 2 else lon) for i, lat, lon in right_rows]
        left_rows += [(1000 + i, lat, -179.99) for i, lat, _ in left_rows[:50]]
    left = spark.createDataFrame(left_rows, "lid long, latitude double, longitude double")
    right = spark.createDataFrame(right_rows, "rid long, latitude double, longitude double")
    got = radius_join(left, right, km).select("lid", "rid").collect()
    pairs = [(r[0], r[1]) for r in got]
    assert len(pairs) == len(set(pairs)), "a pair met in two cells"
    assert set(pairs) == _brute(left, right, km)


@pytest.mark.parametrize("lat_range, lon_range, km", [
    ((43.64, 43.68), (-79.42, -79.36), 4.0),
    ((-0.02, 0.02), (179.98, 180.02), 4.0),
    ((89.97, 90.0), (-180.0, 180.0), 4.0),
])
def test_sums_equal_those_over_pairs_with_far_fewer_rows(spark, lat_range, lon_range, km):
    left = spark.createDataFrame(_points(40, 6, lat_range, lon_range), "lid long, latitude double, longitude double")
    right = (spark.createDataFrame(_points(40000, 7, lat_range, lon_range), "rid long, latitude double, longitude double")
             .select("latitude", "longitude", F.pmod("rid", F.lit(2)).alias("kind"), F.col("rid").alias("weight")))
    pairs, parts = radius_join(left, right, km), radius_sums(left, right, km, ("weight",))
    expected, got = ({tuple(row) for row in df.groupBy("lid", "kind").agg(F.sum("weight")).collect()} for df in (pairs, parts))
    assert got == expected and len(got) == 80
    assert parts.count() * 2 < pairs.count()


def test_sums_come_as_one_row_and_only_from_points_in_reach(spark):
    left = spark.createDataFrame([(1, 43.65, -79.4), (2, 43.65, -79.2), (3, 43.0, -79.4)], "lid long, latitude double, longitude double")
    near = [(43.65 + i * 1e-5, -79.4 + j * 1e-5, 0.5) for i in range(-20, 20) for j in range(-20, 20)]
    right = spark.createDataFrame([*near, (43.65, -79.43, float("nan")), (43.65, -79.2, float("nan"))],
                                  "latitude double, longitude double, weight double")
    rows = {row.lid: row.weight for row in radius_sums(left, right, 2.0, ("weight",)).collect()}
    assert radius_sums(left, right, 2.0, ("weight",)).count() == 2
    assert rows[1] == 800.0 and rows[2] != rows[2] and 3 not in rows


def test_radius_join_edges_and_nulls(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 0.0), (3, float("nan"), 1.0)],
                                 "lid long, latitude double, longitude double")
    right = spark.createDataFrame([(10, 0.0179, 0.0), (11, 0.018, 0.0), (12, 0.0, 0.0),
                                   (13, None, None)],
                                  "rid long, latitude double, longitude double")
    got = {(r["lid"], r["rid"]): r["distance_km"] for r in radius_join(left, right, 2.0).collect()}
    assert set(got) == {(1, 10), (1, 12)}
    assert got[(1, 10)] == pytest.approx(1.990389, abs=1e-6)


def test_radius_join_plan_has_no_nested_loop(spark):
    left = spark.createDataFrame(_points(50, 3, (43.6, 43.7), (-79.5, -79.3)),
                                 "lid long, latitude double, longitude double")
    right = spark.createDataFrame(_points(50, 4, (43.6, 43.7), (-79.5, -79.3)),
                                  "rid long, latitude double, longitude double")
    joined = radius_join(left, right, 2.0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "_cell_part" in plan


def test_within_of_point(spark):
    rows = _points(500, 5, (43.6, 43.7), (-79.45, -79.3))
    df = spark.createDataFrame(rows, "rid long, latitude double, longitude double")
    got = {r["rid"] for r in within_of_point(df, 43.6532, -79.3832, 2.0).collect()}
    d = haversine_km(F.lit(43.6532), F.lit(-79.3832), F.col("latitude"), F.col("longitude"))
    expected = {r["rid"] for r in df.where(d <= 2.0).collect()}
    assert got == expected and got


def test_places_with_a_point_close_by_are_not_searched_for_one(spark, monkeypatch):
    searched = []

    def seen(left, *args, **kwargs):
        searched.append(left.count())
        return radius_sums(left, *args, **kwargs)

    monkeypatch.setattr(features, "radius_sums", seen)
    rows = [*_points(200, 8, (43.651, 43.655), (-79.401, -79.397)), (900, 43.668, -79.399), (901, 43.8, -79.4), (902, 43.8, -79.0)]
    listings = spark.createDataFrame([(*row, 50.0) for row in rows], "id long, latitude double, longitude double, price double")
    businesses = spark.createDataFrame([(43.653, -79.399, 4.0), (43.8, -79.024, 3.0), (43.653, -79.399, 2.0)],
                                       "latitude double, longitude double, stars double")
    alone = features.listings_without_businesses(listings, businesses)
    assert {row.id for row in alone.collect()} == {901}
    assert len(searched) == 1 and searched[0] < 100


def test_recent_incidents_are_counted_without_pairs(spark, monkeypatch):
    reported = [(43.65 + i * 1e-5, -79.4, day) for i in range(40) for day in ("2017-01-01", "2017-01-02", "2017-04-01", "2017-04-02")]
    incidents = spark.createDataFrame(reported, "latitude double, longitude double, day string").select(
        "latitude", "longitude", F.to_timestamp("day").alias("reporteddate"))
    scrapes = spark.createDataFrame([(1, "2017-04-02", 43.65), (1, "2017-04-03", 43.65), (2, "2017-04-02", 44.0)],
                                    "id long, day string, latitude double").select(
        "id", F.to_date("day").alias("last_scraped"), "latitude", F.lit(-79.4).alias("longitude"))
    found = []

    def seen(*args, **kwargs):
        found.append(radius_sums(*args, **kwargs))
        return found[-1]

    monkeypatch.setattr(recent, "radius_sums", seen, raising=False)
    rows = {(row.id, str(row.last_scraped)): row.num_recent_crimes for row in recent.recent_incidents(scrapes, incidents).collect()}
    assert rows == {(1, "2017-04-02"): 80, (1, "2017-04-03"): 80, (2, "2017-04-02"): 0}
    assert [df.count() for df in found] == [2]
