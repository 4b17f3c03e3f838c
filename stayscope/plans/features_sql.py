"""Reference SQL (DuckDB dialect) for the neighbourhood feature jobs.

These are deliberately brute force: every pair of rows is compared with the
haversine distance, with no grid. Tests compare them with the grid-joined
jobs of :mod:`stayscope.plans.features`, so the two share no join logic.
"""

from __future__ import annotations

from stayscope.functions.geo import haversine_sql
from stayscope.plans.cleaning_sql import (
    CLEAN_BUSINESSES_CTE,
    CLEAN_INCIDENTS_CTE,
    CLEAN_LISTINGS_CTE,
    CURRENT_LISTINGS_CTE,
)

_INPUTS = f"{CURRENT_LISTINGS_CTE}, {CLEAN_BUSINESSES_CTE}, {CLEAN_INCIDENTS_CTE}"


def _near(a: str, b: str, km: float = 2.0) -> str:
    return haversine_sql(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude") + f" <= {km}"


def _dist(a: str, b: str) -> str:
    return haversine_sql(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")


_STATS = (
    f"bs AS (SELECT l.id, count(*) AS n, avg(b.stars) AS a FROM cur l JOIN clean_b b ON {_near('l', 'b')} GROUP BY l.id), "
    f"ic AS (SELECT l.id, count(*) AS n FROM cur l JOIN clean_i i ON {_near('l', 'i')} GROUP BY l.id)")

_FEATURE_SELECT = (
    "SELECT l.id, l.latitude, l.longitude, l.bathrooms, l.bedrooms, l.beds, l.review_scores_rating, "
    "l.review_scores_location, CAST(coalesce(bs.n, 0) AS BIGINT) AS num_businesses_in_neighborhood, "
    "CAST(coalesce(ic.n, 0) AS BIGINT) AS num_crimes_in_neighborhood, CAST(l.price AS DOUBLE) AS price, "
    "bs.a AS avg_business_rating")

# The inner feature table as a common table expression named ``ft``.
FEATURE_TABLE_CTE = (f"{_INPUTS}, {_STATS}, ft AS ({_FEATURE_SELECT} "
                     "FROM cur l JOIN bs ON bs.id = l.id JOIN ic ON ic.id = l.id)")

# Complete feature rows (no NULL column) as ``cf``, before any price cap.
COMPLETE_FEATURES_CTE = (
    FEATURE_TABLE_CTE + ", cf AS (SELECT * FROM ft WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL "
    "AND review_scores_rating IS NOT NULL AND review_scores_location IS NOT NULL "
    "AND price IS NOT NULL AND avg_business_rating IS NOT NULL)")

# build_feature_table: listings with at least one business and one incident within 2 km.
FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM ft"

# feature_table_text_roundtrip: feature rows with no NULL column survive the text checks.
FEATURE_TEXT_ROUNDTRIP_SQL = f"WITH {COMPLETE_FEATURES_CTE} SELECT * FROM cf"

# build_feature_table_left: every current listing, zero counts where nothing is near.
FEATURE_TABLE_LEFT_SQL = (f"WITH {_INPUTS}, {_STATS} {_FEATURE_SELECT} "
                          "FROM cur l LEFT JOIN bs ON bs.id = l.id LEFT JOIN ic ON ic.id = l.id")

# build_feature_table_hash_sampled: listings and businesses kept by an MD5 key hash (seed 0).
FEATURE_TABLE_HASH_SAMPLED_SQL = (
    f"WITH {_INPUTS}, "
    "sl AS (SELECT * FROM cur WHERE substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8) < '1999999a'), "
    "sb AS (SELECT * FROM clean_b WHERE substr(md5('0:' || business_id), 1, 8) < '1999999a'), "
    f"bs AS (SELECT l.id, count(*) AS n, avg(b.stars) AS a FROM sl l JOIN sb b ON {_near('l', 'b')} GROUP BY l.id), "
    f"ic AS (SELECT l.id, count(*) AS n FROM sl l JOIN clean_i i ON {_near('l', 'i')} GROUP BY l.id) "
    f"{_FEATURE_SELECT} FROM sl l JOIN bs ON bs.id = l.id JOIN ic ON ic.id = l.id")

# listing_business_pairs: every listing-business pair within 2 km.
LISTING_BUSINESS_PAIRS_SQL = (
    f"WITH {_INPUTS} SELECT l.id, b.business_id, {_dist('l', 'b')} AS distance_km "
    f"FROM cur l JOIN clean_b b ON {_near('l', 'b')}")

# listing_incident_pairs: every listing-incident pair within 2 km.
LISTING_INCIDENT_PAIRS_SQL = (
    f"WITH {_INPUTS} SELECT l.id, i.objectid, {_dist('l', 'i')} AS distance_km "
    f"FROM cur l JOIN clean_i i ON {_near('l', 'i')}")

# business_stats_per_listing: count and mean stars of businesses within 2 km.
BUSINESS_STATS_SQL = (
    f"WITH {_INPUTS}, {_STATS} SELECT l.id, CAST(coalesce(bs.n, 0) AS BIGINT) AS num_businesses, "
    "bs.a AS avg_business_rating FROM cur l LEFT JOIN bs ON bs.id = l.id")

# open_business_stats_per_listing: as above, open businesses only.
OPEN_BUSINESS_STATS_SQL = (
    f"WITH {_INPUTS}, ob AS (SELECT l.id, count(*) AS n, avg(b.stars) AS a FROM cur l "
    f"JOIN clean_b b ON b.is_open = 1 AND {_near('l', 'b')} GROUP BY l.id) "
    "SELECT l.id, CAST(coalesce(ob.n, 0) AS BIGINT) AS num_open_businesses, "
    "ob.a AS avg_open_business_rating FROM cur l LEFT JOIN ob ON ob.id = l.id")

# incident_counts_per_listing: incidents within 2 km.
INCIDENT_COUNTS_SQL = (
    f"WITH {_INPUTS}, {_STATS} SELECT l.id, CAST(coalesce(ic.n, 0) AS BIGINT) AS num_crimes "
    "FROM cur l LEFT JOIN ic ON ic.id = l.id")

# incident_mix_per_listing: incidents within 2 km per major crime category.
INCIDENT_MIX_SQL = (
    f"WITH {_INPUTS} SELECT l.id, i.mci, CAST(count(*) AS BIGINT) AS num_crimes "
    f"FROM cur l JOIN clean_i i ON {_near('l', 'i')} GROUP BY l.id, i.mci")

# incident_counts_by_year_per_listing: incidents within 2 km per occurrence year.
INCIDENT_COUNTS_BY_YEAR_SQL = (
    f"WITH {_INPUTS} SELECT l.id, i.occurrenceyear, CAST(count(*) AS BIGINT) AS num_crimes "
    f"FROM cur l JOIN clean_i i ON {_near('l', 'i')} GROUP BY l.id, i.occurrenceyear")

# listings_without_food_nearby: listings with no business within 2 km.
LISTINGS_WITHOUT_FOOD_SQL = (
    f"WITH {_INPUTS} SELECT l.id, l.latitude, l.longitude, CAST(l.price AS DOUBLE) AS price "
    f"FROM cur l WHERE NOT EXISTS (SELECT 1 FROM clean_b b WHERE {_near('l', 'b')})")

# neighbour_price_means: other listings within 2 km, their count and mean price.
NEIGHBOUR_PRICE_MEANS_SQL = (
    f"WITH {CURRENT_LISTINGS_CTE}, nb AS (SELECT l.id, count(*) AS n, avg(CAST(o.price AS DOUBLE)) AS m "
    f"FROM cur l JOIN cur o ON o.id <> l.id AND {_near('l', 'o')} GROUP BY l.id) "
    "SELECT l.id, CAST(coalesce(nb.n, 0) AS BIGINT) AS num_neighbours, nb.m AS mean_neighbour_price "
    "FROM cur l LEFT JOIN nb ON nb.id = l.id")

# incident_trend_per_listing: yearly counts within 2 km and the change on the calendar year before.
INCIDENT_TREND_SQL = (
    f"WITH {_INPUTS}, y AS (SELECT l.id, i.occurrenceyear, CAST(count(*) AS BIGINT) AS num_crimes "
    f"FROM cur l JOIN clean_i i ON {_near('l', 'i')} GROUP BY l.id, i.occurrenceyear) "
    "SELECT a.id, a.occurrenceyear, a.num_crimes, CAST(coalesce(b.num_crimes, 0) AS BIGINT) "
    "AS previous_year_crimes, a.num_crimes - coalesce(b.num_crimes, 0) AS change FROM y a "
    "LEFT JOIN y b ON b.id = a.id AND b.occurrenceyear = a.occurrenceyear - 1")

# recent_incidents_per_scrape: incidents within 2 km reported in the 90 days before each scrape.
RECENT_INCIDENTS_SQL = (
    f"WITH {CLEAN_LISTINGS_CTE}, {CLEAN_INCIDENTS_CTE}, told AS (SELECT DISTINCT c.latitude, c.longitude, objectid, "
    "i.reporteddate FROM clean_i c JOIN incidents i USING (objectid)), "
    f"near AS (SELECT l.id, l.last_scraped, count(*) AS n FROM clean_l l JOIN told i ON {_near('l', 'i')} "
    "AND i.reporteddate < CAST(l.last_scraped AS TIMESTAMPTZ) "
    "AND i.reporteddate >= CAST(l.last_scraped - 90 AS TIMESTAMPTZ) GROUP BY ALL) "
    "SELECT l.id, l.last_scraped, CAST(coalesce(n, 0) AS BIGINT) AS num_recent_crimes "
    "FROM clean_l l LEFT JOIN near USING (id, last_scraped)")

# stream_incident_periods: incidents within 2 km per period of 30 days that ended 30 days before the newest report.
INCIDENT_PERIODS_SQL = (
    f"WITH {CURRENT_LISTINGS_CTE}, {CLEAN_INCIDENTS_CTE}, told AS (SELECT DISTINCT c.latitude, c.longitude, objectid, "
    "i.reporteddate, floor(epoch(i.reporteddate) / 2592000) AS period FROM clean_i c JOIN incidents i USING (objectid)) "
    "SELECT l.id, CAST(make_timestamp(CAST(i.period * 2592000000000 AS BIGINT)) AS DATE) AS period_start, "
    f"CAST(count(*) AS BIGINT) AS num_crimes FROM cur l JOIN told i ON {_near('l', 'i')} "
    "WHERE (i.period + 2) * 2592000 <= (SELECT max(epoch(reporteddate)) FROM told) GROUP BY ALL")

# nearest_food_businesses: the five nearest open businesses of every current listing.
NEAREST_FOOD_SQL = (
    f"WITH {CURRENT_LISTINGS_CTE}, {CLEAN_BUSINESSES_CTE}, ranked AS (SELECT l.id, "
    f"CAST(row_number() OVER (PARTITION BY l.id ORDER BY {_dist('l', 'b')}, b.business_id) AS INTEGER) AS place, "
    f"b.business_id, b.name, b.stars, {_dist('l', 'b')} AS distance_km FROM cur l, clean_b b WHERE b.is_open = 1) "
    "SELECT * FROM ranked WHERE place <= 5")
