"""Reference SQL (DuckDB dialect) for the city price map."""

from __future__ import annotations

from stayscope.plans.cleaning_sql import (
    CLEAN_BUSINESSES_CTE,
    CLEAN_INCIDENTS_CTE,
    CURRENT_LISTINGS_CTE,
)

_INPUTS = f"{CURRENT_LISTINGS_CTE}, {CLEAN_BUSINESSES_CTE}, {CLEAN_INCIDENTS_CTE}"

# neighbourhood_price_grid: listings, businesses and incidents per 0.01-degree cell.
PRICE_GRID_SQL = (
    f"WITH {_INPUTS}, rows AS ("
    "SELECT floor((latitude + 90.0) / 0.01) AS r, floor((longitude + 180.0) / 0.01) AS c, "
    "1 AS l, CAST(price AS DOUBLE) AS p, 0 AS b, CAST(NULL AS DOUBLE) AS s, 0 AS i FROM cur "
    "UNION ALL SELECT floor((latitude + 90.0) / 0.01), floor((longitude + 180.0) / 0.01), "
    "0, NULL, 1, stars, 0 FROM clean_b "
    "UNION ALL SELECT floor((latitude + 90.0) / 0.01), floor((longitude + 180.0) / 0.01), "
    "0, NULL, 0, NULL, 1 FROM clean_i) "
    "SELECT (r + 0.5) * 0.01 - 90.0 AS cell_latitude, (c + 0.5) * 0.01 - 180.0 AS cell_longitude, "
    "CAST(sum(l) AS BIGINT) AS listings, avg(p) AS mean_price, CAST(sum(b) AS BIGINT) AS businesses, "
    "avg(s) AS mean_stars, CAST(sum(i) AS BIGINT) AS incidents FROM rows GROUP BY r, c")
