"""Scalar column functions: distance, money, categories and CSV line splitting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stayscope.functions.categories import food_labels, has_food_label, label_set
from stayscope.functions.geo import haversine_km
from stayscope.functions.money import money_status, parse_money


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("a, b, expected", [
    ((0.0, 0.0), (1.0, 0.0), 111.194927),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
    ((0.0, 0.0), (0.0179, 0.0), 1.990389),
    ((0.0, 0.0), (0.018, 0.0), 2.001509),
    ((43.65, -79.38), (43.65, -79.38), 0.0),
])
def test_haversine_known_distances(spark, a, b, expected):
    schema = "lat1 double, lon1 double, lat2 double, lon2 double"
    got = _one(spark, haversine_km("lat1", "lon1", "lat2", "lon2"), schema, (*a, *b))
    assert got == pytest.approx(expected, abs=1e-6)


def test_haversine_null_and_antipode(spark):
    schema = "lat1 double, lon1 double, lat2 double, lon2 double"
    assert _one(spark, haversine_km("lat1", "lon1", "lat2", "lon2"), schema,
                (None, 0.0, 1.0, 1.0)) is None
    antipode = _one(spark, haversine_km("lat1", "lon1", "lat2", "lon2"), schema,
                    (45.0, 10.0, -45.0, -170.0))
    assert not math.isnan(antipode)
    assert antipode == pytest.approx(math.pi * 6371.0, rel=1e-9)


@pytest.mark.parametrize("text, amount, status", [
    ("$85.00", 85.0, "ok"),
    ("$1,200.00", 1200.0, "ok"),
    (" $1,200.00 ", 1200.0, "ok"),
    ("  $85.00\t", 85.0, "ok"),
    ("N/A", None, "not_available"),
    ("", None, "missing"),
    ("   ", None, "missing"),
    (None, None, "missing"),
    ("$12.50abc", None, "unparseable"),
    ("$$5.00", None, "unparseable"),
    ("85", 85.0, "ok"),
])
def test_money_parsing(spark, text, amount, status):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_money("t").alias("a"), money_status("t").alias("s")).first()
    assert (None if row["a"] is None else float(row["a"])) == amount
    assert row["s"] == status


def test_label_sets(spark):
    rows = [("Restaurants, Pizza, Restaurants",), ("Food Trucks",), (None,),
            ("Shopping, Food",), ("food, Bars ",), ("",)]
    df = spark.createDataFrame(rows, "categories string").select(label_set("categories").alias("l"))
    out = df.select("l", food_labels("l").alias("f"), has_food_label("l").alias("is_food")).collect()
    assert out[0]["l"] == ["Pizza", "Restaurants"] and out[0]["f"] == ["Pizza", "Restaurants"]
    assert out[1]["f"] == [] and out[1]["is_food"] is False
    assert out[2]["l"] is None and out[2]["f"] is None and out[2]["is_food"] is False
    assert out[3]["f"] == ["Food"] and out[3]["is_food"] is True
    # labels are compared exactly: lower case and a trailing space do not match
    assert out[4]["l"] == ["Bars ", "food"] and out[4]["is_food"] is False
    assert out[5]["l"] == [""]


def test_haversine_matches_python_on_random_points(spark):
    import random

    rng = random.Random(3)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90),
            rng.uniform(-180, 180)) for _ in range(500)]
    df = spark.createDataFrame(pts, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r["d"] for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).collect()]
    for (la1, lo1, la2, lo2), d in zip(pts, got):
        a = (math.sin(math.radians(la2 - la1) / 2) ** 2 + math.cos(math.radians(la1))
             * math.cos(math.radians(la2)) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        expected = 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
        assert d == pytest.approx(expected, rel=1e-12, abs=1e-9)


def test_money_matches_decimal_on_random_text(spark):
    import random
    import re
    from decimal import Decimal, ROUND_HALF_UP

    rng = random.Random(5)
    pieces = ["$", "1", "2", "0", "9", ",", ".", " ", "\t", "x", "-", "N/A"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["a"] for r in df.select(parse_money("t").alias("a")).collect()]
    for text, amount in zip(texts, got):
        body = re.sub(r"^\s+|\s+$", "", text)
        body = body[1:] if body.startswith("$") else body
        body = body.replace(",", "")
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", body) and len(body.split(".")[0].lstrip("0")) <= 10:
            expected = Decimal(body).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert amount == expected, text
        elif not re.fullmatch(r"[0-9]+(\.[0-9]+)?", body):
            assert amount is None, text
