"""Reference SQL (DuckDB dialect) for request features and point lookups."""

from __future__ import annotations

from stayscope.functions.geo import haversine_sql
from stayscope.plans.cleaning_sql import (
    CLEAN_BUSINESSES_CTE,
    CLEAN_INCIDENTS_CTE,
    CURRENT_LISTINGS_CTE,
)
from stayscope.plans.scoring import DOWNTOWN

_INPUTS = (f"{CURRENT_LISTINGS_CTE}, {CLEAN_BUSINESSES_CTE}, {CLEAN_INCIDENTS_CTE}, "
           "req AS (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)")


def _near(a: str, b: str) -> str:
    return haversine_sql(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude") + " <= 2.0"


def _from_point(t: str) -> str:
    return haversine_sql(str(DOWNTOWN[0]), str(DOWNTOWN[1]), f"{t}.latitude", f"{t}.longitude")


_LOCATED = "(r.latitude IS NOT NULL AND r.longitude IS NOT NULL)"

# request_neighbourhood_features: the eight model inputs of every request.
REQUEST_FEATURES_SQL = (
    f"WITH {_INPUTS}, "
    "rs AS (SELECT r.request_id, avg(l.review_scores_rating) AS a1, avg(l.review_scores_location) AS a2 "
    "FROM req r JOIN cur l ON l.review_scores_rating IS NOT NULL AND l.review_scores_location IS NOT NULL "
    f"AND {_near('r', 'l')} GROUP BY r.request_id), "
    f"rb AS (SELECT r.request_id, count(*) AS n, avg(b.stars) AS a FROM req r JOIN clean_b b ON {_near('r', 'b')} "
    "GROUP BY r.request_id), "
    f"ri AS (SELECT r.request_id, count(*) AS n FROM req r JOIN clean_i i ON {_near('r', 'i')} "
    "GROUP BY r.request_id) "
    "SELECT r.request_id, r.bathrooms, r.bedrooms, r.beds, "
    f"CASE WHEN {_LOCATED} THEN rs.a1 END AS scores_rating, "
    f"CASE WHEN {_LOCATED} THEN rs.a2 END AS scores_location, "
    f"CAST(CASE WHEN {_LOCATED} THEN coalesce(rb.n, 0) END AS BIGINT) AS num_businesses, "
    f"CAST(CASE WHEN {_LOCATED} THEN coalesce(ri.n, 0) END AS BIGINT) AS num_crimes, "
    f"CASE WHEN {_LOCATED} THEN rb.a END AS avg_business_rating "
    "FROM req r LEFT JOIN rs ON rs.request_id = r.request_id LEFT JOIN rb ON rb.request_id = r.request_id "
    "LEFT JOIN ri ON ri.request_id = r.request_id")

# request_neighbour_listings: current listings within 2 km of each request.
REQUEST_NEIGHBOUR_LISTINGS_SQL = (
    f"WITH {_INPUTS} SELECT r.request_id, l.id, "
    + haversine_sql("r.latitude", "r.longitude", "l.latitude", "l.longitude")
    + f" AS distance_km, CAST(l.price AS DOUBLE) AS price FROM req r JOIN cur l ON {_near('r', 'l')}")

# businesses_near_point: cleaned businesses within 2 km of the downtown point.
BUSINESSES_NEAR_POINT_SQL = (
    f"WITH {_INPUTS} SELECT business_id, name, stars, {_from_point('b')} AS distance_km "
    f"FROM clean_b b WHERE {_from_point('b')} <= 2.0")

# incidents_near_point: cleaned incidents within 2 km of the downtown point.
INCIDENTS_NEAR_POINT_SQL = (
    f"WITH {_INPUTS} SELECT objectid, mci, occurrenceyear, {_from_point('i')} AS distance_km "
    f"FROM clean_i i WHERE {_from_point('i')} <= 2.0")

# point_neighbourhood_summary: the neighbourhood features of the downtown point.
POINT_SUMMARY_SQL = (
    f"WITH {_INPUTS} SELECT "
    "(SELECT avg(review_scores_rating) FROM cur l WHERE review_scores_rating IS NOT NULL "
    f"AND review_scores_location IS NOT NULL AND {_from_point('l')} <= 2.0) AS scores_rating, "
    "(SELECT avg(review_scores_location) FROM cur l WHERE review_scores_rating IS NOT NULL "
    f"AND review_scores_location IS NOT NULL AND {_from_point('l')} <= 2.0) AS scores_location, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM clean_b b WHERE {_from_point('b')} <= 2.0) AS num_businesses, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM clean_i i WHERE {_from_point('i')} <= 2.0) AS num_crimes, "
    f"(SELECT avg(stars) FROM clean_b b WHERE {_from_point('b')} <= 2.0) AS avg_business_rating")

