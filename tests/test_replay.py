"""Jobs that look back in time, price locally or group incidents, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans import  history
from stayscope.streaming.refresh import upsert_deliveries

F_COLUMNS = [f"f{i}" for i in range(8)]


def _km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(a, 1)))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_hotspots_equal_chains_of_dense_incidents(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    table = jobs.cleaned_incidents(spark, folder).where("latitude != 0 OR longitude != 0").toPandas()
    points = table.groupby(["latitude", "longitude"]).objectid.agg(["size", "min"]).reset_index()
    lat, lon, n = (points[c].to_numpy() for c in ("latitude", "longitude", "size"))
    near = np.stack([_km(a, b, lat, lon) <= 0.2 for a, b in zip(lat, lon)])
    dense, spot = near @ n * 1000 >= n.sum(), np.arange(len(n))
    for _ in range(len(n)):
        least = np.array([spot[row & dense].min(initial=own) if is_dense else own for row, is_dense, own in zip(near, dense, spot)])
        if (least == spot).all():
            break
        spot = least
    listings = jobs.current_listing_table(spark, folder).select("latitude", "longitude").toPandas().to_numpy(float)
    expected = {}
    for group in np.unique(spot[dense]):
        own = dense & (spot == group)
        visited = sum((_km(a, b, lat[own], lon[own]) <= 0.2).any() for a, b in listings)
        expected[points["min"][own].min()] = (n[own].sum(), np.average(lat[own], weights=n[own]), np.average(lon[own], weights=n[own]), visited)
    found = {row.hotspot_id: tuple(row)[1:] for row in jobs.incident_hotspots(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(row, rel=1e-9) for key, row in expected.items())


def test_price_history_in_any_order_of_scrapes(spark, tmp_path):
    rows = [(1, 1, 100), (1, 3, 100), (1, 5, 100), (1, 2, 120), (1, 4, 100), (2, 3, 70), (2, 1, 70), (3, 5, 9)]
    scrapes = spark.createDataFrame([(i, dt.date(2018, 1, day), price) for i, day, price in rows], "id long, last_scraped date, price int")
    expected = {(1, 1, 2, 100), (1, 2, 3, 120), (1, 3, None, 100), (2, 1, None, 70), (3, 5, None, 9)}
    for number, days in enumerate([(1, 2, 3, 4, 5), (5, 1, 3, 2, 4, 2), (4, 5, 3, 1, 2)]):
        deliveries = [(f"{i}" if i < 5 else f"{days.index(day)}", scrapes.where(F.dayofmonth("last_scraped") == day)) for i, day in enumerate(days)]
        found = upsert_deliveries(spark, str(tmp_path / str(number)), deliveries, history.merge_history).collect()
        assert {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price) for r in found} == expected and len(found) == 5
