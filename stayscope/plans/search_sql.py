"""Reference SQL (DuckDB dialect) for the listing searches."""

from __future__ import annotations

from stayscope.functions.geo import haversine_sql
from stayscope.plans.cleaning_sql import (
    CLEAN_BUSINESSES_CTE,
    CLEAN_INCIDENTS_CTE,
    CLEAN_LISTINGS_CTE,
)
from stayscope.plans.features_sql import COMPLETE_FEATURES_CTE

# search_listings: complete rows under 1,000 strictly inside the example ranges.
SEARCH_LISTINGS_SQL = (
    f"WITH {COMPLETE_FEATURES_CTE} SELECT * FROM cf WHERE price < 1000 "
    "AND num_crimes_in_neighborhood > 2000 AND num_crimes_in_neighborhood < 2600 "
    "AND avg_business_rating > 4 AND avg_business_rating < 5 "
    "AND review_scores_rating > 90 AND review_scores_rating < 100")

_MATCH = (
    "(s.min_crimes IS NULL OR f.num_crimes_in_neighborhood > s.min_crimes) "
    "AND (s.max_crimes IS NULL OR f.num_crimes_in_neighborhood < s.max_crimes) "
    "AND (s.min_business_rating IS NULL OR f.avg_business_rating > s.min_business_rating) "
    "AND (s.max_business_rating IS NULL OR f.avg_business_rating < s.max_business_rating) "
    "AND (s.min_review_rating IS NULL OR f.review_scores_rating > s.min_review_rating) "
    "AND (s.max_review_rating IS NULL OR f.review_scores_rating < s.max_review_rating) "
    "WHERE f.price < 1000")

# batch_search_listings: every saved search against every complete row under 1,000.
BATCH_SEARCH_SQL = (
    f"WITH {COMPLETE_FEATURES_CTE} SELECT s.search_id, f.id, f.num_crimes_in_neighborhood, "
    f"f.avg_business_rating, f.review_scores_rating, f.price FROM cf f JOIN search_requests s ON {_MATCH}")


def _near(table: str) -> str:
    return haversine_sql("l.latitude", "l.longitude", f"{table}.latitude", f"{table}.longitude") + " <= 2.0"


# saved_search_alerts: each search's first match with each listing, scrape by scrape.
SEARCH_ALERTS_SQL = (
    f"WITH {CLEAN_LISTINGS_CTE}, {CLEAN_BUSINESSES_CTE}, {CLEAN_INCIDENTS_CTE}, "
    "told AS (SELECT DISTINCT c.*, i.reporteddate FROM clean_i c JOIN incidents i USING (objectid)), "
    f"bs AS (SELECT l.id, l.last_scraped, avg(b.stars) AS a FROM clean_l l JOIN clean_b b ON {_near('b')} GROUP BY ALL), "
    f"ic AS (SELECT l.id, l.last_scraped, count(*) AS n FROM clean_l l JOIN told i ON {_near('i')} "
    "AND i.reporteddate < CAST(l.last_scraped AS TIMESTAMPTZ) GROUP BY ALL), "
    "f AS (SELECT l.id, l.last_scraped, ic.n AS num_crimes_in_neighborhood, bs.a AS avg_business_rating, l.review_scores_rating, "
    "CAST(l.price AS DOUBLE) AS price FROM clean_l l JOIN bs USING (id, last_scraped) JOIN ic USING (id, last_scraped) "
    "WHERE l.bathrooms IS NOT NULL AND l.bedrooms IS NOT NULL AND l.beds IS NOT NULL "
    "AND l.review_scores_rating IS NOT NULL AND l.review_scores_location IS NOT NULL) "
    "SELECT s.search_id, f.id, f.last_scraped AS first_matched, f.num_crimes_in_neighborhood, f.avg_business_rating, "
    f"f.review_scores_rating, f.price FROM f JOIN search_requests s ON {_MATCH} "
    "QUALIFY row_number() OVER (PARTITION BY s.search_id, f.id ORDER BY f.last_scraped) = 1")
