"""Cleaning rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from stayscope.plans import cleaning
from stayscope.schemas import INCIDENT_SCHEMA

LISTING_SCHEMA = (
    "id long, last_scraped date, listing_url string, picture_url string, street string, "
    "city string, state string, zipcode string, country string, latitude double, "
    "longitude double, property_type string, room_type string, accommodates int, "
    "bathrooms double, bedrooms double, beds double, bed_type string, amenities string, "
    "price string, weekly_price string, monthly_price string, security_deposit string, "
    "cleaning_fee string, number_of_reviews int, review_scores_rating double, "
    "review_scores_accuracy double, review_scores_cleanliness double, "
    "review_scores_checkin double, review_scores_communication double, "
    "review_scores_location double, review_scores_value double, "
    "cancellation_policy string, reviews_per_month double")


def _listing(listing_id, day, price, lat=43.65, lon=-79.38, rpm=None, city="Toronto "):
    return (listing_id, dt.date(2018, 1, day), "u", None, "s", city, "ON", "z", "Canada",
            lat, lon, "Apartment", "Entire home", 2, 1.0, 1.0, 1.0, "Real Bed", "{}",
            price, "$1,000.00", None, " $50 ", "oops", 3, 95.0, 10.0, 10.0, 10.0, 10.0, 9.0,
            10.0, "strict", rpm)


def test_listing_cleaning_and_current_rows(spark):
    rows = [
        _listing(1, 1, "$85.00"), _listing(1, 1, "$85.00"),          # an exact repeat
        _listing(1, 5, "N/A"),                                        # newest scrape unusable
        _listing(2, 3, ' $1,200.00 ', rpm=0.5), _listing(2, 4, "$90.00", lat=None),
        _listing(3, 2, ""), _listing(4, 2, None), _listing(5, 2, "$12.5.0"),
    ]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    cleaned = {(r["id"], r["last_scraped"].day): r for r in cleaning.clean_listings(df).collect()}
    assert set(cleaned) == {(1, 1), (2, 3)}
    first = cleaned[(1, 1)]
    assert float(first["price"]) == 85.0 and float(first["weekly_price"]) == 1000.0
    assert float(first["security_deposit"]) == 50.0 and first["cleaning_fee"] is None
    assert first["reviews_per_month"] == 0.0 and first["city"] == "Toronto "
    assert float(cleaned[(2, 3)]["price"]) == 1200.0 and cleaned[(2, 3)]["reviews_per_month"] == 0.5
    current = {r["id"]: r["last_scraped"].day
               for r in cleaning.current_listings(cleaning.clean_listings(df)).collect()}
    assert current == {1: 1, 2: 3}


def test_business_cleaning_rules(spark):
    schema = ("business_id string, name string, address string, city string, state string, "
              "postal_code string, latitude double, longitude double, stars double, "
              "review_count long, is_open long, categories string")
    base = ("n", "", "Toronto", "ON", "M5V", 43.65, -79.38, 4.0, 10, 1)
    rows = [("a", *base[:9], 0, "Restaurants, Pizza, Restaurants"),
            ("b", *base, "Food Trucks"), ("c", *base, None), ("d", *base, "Shopping, Food"),
            ("e", "n", "", "toronto", "ON", "M5V", 43.6, -79.3, 4.0, 1, 1, "Food"),
            ("f", "n", "", "Toronto", "OH", "M5V", 43.6, -79.3, 4.0, 1, 1, "Food"),
            ("g", "n", "", "Toronto", "ON", "M5V", 43.6, -79.3, None, 1, 1, "Food"),
            ("h", *base, "Bars , food"), ("a", *base[:9], 0, "Restaurants, Pizza, Restaurants")]
    out = {r["business_id"]: r for r in
           cleaning.clean_businesses(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"a", "d"}
    assert out["a"]["categories"] == ["Pizza", "Restaurants"] and out["a"]["is_open"] == 0
    assert out["a"]["city"] == "TNT" and out["d"]["categories"] == ["Food", "Shopping"]


def test_incident_cleaning_and_rejects(spark):
    names = [f.name for f in INCIDENT_SCHEMA.fields]

    def row(objectid, **over):
        values = {n: None for n in names}
        values.update(objectid=objectid, event_unique_id="GO-1", offence="Assault", mci="Assault",
                      ucr_code=1410, premisetype="House", occurrenceyear=2001,
                      occurrencemonth="May", division="NSA", lat=0.0, long=0.0,
                      reporteddate=dt.datetime(2016, 1, 1))
        values.update(over)
        return tuple(values[n] for n in names)

    rows = [row(1), row(1), row(2, premisetype=""), row(3, division=None), row(4, lat=None),
            row(5, occurrenceyear=None, occurrencemonth=None), row(6, premisetype=" ")]
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    kept = {r["objectid"]: r for r in cleaning.clean_incidents(df).collect()}
    assert set(kept) == {1, 6}
    assert kept[1]["division"] == "NSA" and kept[1]["latitude"] == 0.0
    assert kept[1]["occurrenceyear"] == 2001
    rejects = {r["objectid"]: r["reason"] for r in cleaning.incident_rejects(df).collect()}
    assert rejects == {2: "premisetype", 3: "division", 4: "lat", 5: "occurrenceyear"}


def test_price_request_checks(spark):
    rows = [(1, dt.datetime(2019, 1, 1), 43.6, -79.4, 1.0, 1.0, 1.0),
            (1, dt.datetime(2019, 1, 1), 43.6, -79.4, 1.0, 1.0, 1.0),
            (2, dt.datetime(2019, 1, 2), None, -79.4, 1.0, 1.0, 1.0),
            (3, dt.datetime(2019, 1, 3), 43.6, -79.4, None, 1.0, 40.0)]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, latitude double, "
                                     "longitude double, bedrooms double, bathrooms double, beds double")
    out = {r["request_id"]: r["status"] for r in cleaning.price_request_checks(df).collect()}
    assert out == {1: "ok", 2: "no_coordinates", 3: "missing_rooms"}
