"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states what the matching job in :mod:`stayscope.plans.cleaning`
returns, over views named after the input tables. Tests run both and compare
the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from stayscope.functions.categories import FOOD_LABELS
from stayscope.functions.money import money_sql
from stayscope.schemas import (
    CLEAN_LISTING_COLUMNS,
    INCIDENT_REQUIRED,
    LISTING_FIELDS,
    MONEY_COLUMNS,
)


def _listing_select(source: str) -> str:
    cols = []
    for name in CLEAN_LISTING_COLUMNS:
        if name in MONEY_COLUMNS:
            cols.append(f"{money_sql(name)} AS {name}")
        elif name == "reviews_per_month":
            cols.append("coalesce(reviews_per_month, 0.0) AS reviews_per_month")
        else:
            cols.append(name)
    return (f"SELECT * FROM (SELECT {', '.join(cols)} FROM {source}) "
            "WHERE price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
            "QUALIFY row_number() OVER (PARTITION BY id, last_scraped) = 1")


CLEAN_LISTINGS_CTE = f"clean_l AS ({_listing_select('listings')})"

CURRENT_LISTINGS_CTE = (
    CLEAN_LISTINGS_CTE + ", cur AS (SELECT * FROM clean_l QUALIFY row_number() OVER "
    "(PARTITION BY id ORDER BY last_scraped DESC) = 1)")

_FOOD_LIST = "[" + ", ".join("'" + label.replace("'", "''") + "'" for label in FOOD_LABELS) + "]"

CLEAN_BUSINESSES_CTE = (
    "clean_b AS (SELECT business_id, name, 'TNT' AS city, state, "
    "list_sort(list_distinct(string_split(categories, ', '))) AS categories, latitude, longitude, "
    "review_count, stars, is_open FROM businesses WHERE city = 'Toronto' AND state = 'ON' "
    "AND categories IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    f"AND stars IS NOT NULL AND list_has_any(string_split(categories, ', '), {_FOOD_LIST}) "
    "QUALIFY row_number() OVER (PARTITION BY business_id) = 1)")

_INCIDENT_TEXT = ("premisetype", "offence", "occurrencemonth", "mci", "division")


def _present(name: str) -> str:
    if name in _INCIDENT_TEXT:
        return f"({name} IS NOT NULL AND {name} <> '')"
    return f"({name} IS NOT NULL)"


CLEAN_INCIDENTS_CTE = (
    "clean_i AS (SELECT objectid, premisetype, offence, occurrenceyear, occurrencemonth, mci, "
    "division, lat AS latitude, long AS longitude FROM incidents WHERE "
    + " AND ".join(_present(n) for n in INCIDENT_REQUIRED)
    + " AND objectid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY objectid) = 1)")

# clean_listings: cleaned scrapes, one row per (id, last_scraped).
CLEAN_LISTINGS_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT * FROM clean_l"

# current_listings: the newest cleaned scrape per id.
CURRENT_LISTINGS_SQL = f"WITH {CURRENT_LISTINGS_CTE} SELECT * FROM cur"

# clean_businesses: in-city food businesses, one row per business_id.
CLEAN_BUSINESSES_SQL = f"WITH {CLEAN_BUSINESSES_CTE} SELECT * FROM clean_b"

# clean_incidents: complete incident reports, one row per objectid.
CLEAN_INCIDENTS_SQL = f"WITH {CLEAN_INCIDENTS_CTE} SELECT * FROM clean_i"

# incident_rejects: dropped reports and the first missing field.
INCIDENT_REJECTS_SQL = (
    "SELECT objectid, reason FROM (SELECT objectid, CASE "
    + " ".join(f"WHEN NOT {_present(n)} THEN '{n}'" for n in INCIDENT_REQUIRED)
    + " END AS reason FROM incidents) WHERE reason IS NOT NULL AND objectid IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY objectid) = 1")

# parse_listing_prices: price text, amount and status per (id, last_scraped).
LISTING_PRICES_SQL = (
    "SELECT id, last_scraped, price AS price_text, " + money_sql("price") + " AS price, "
    "CASE WHEN price IS NULL OR regexp_replace(price, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing' "
    "WHEN regexp_replace(price, '^\\s+|\\s+$', '', 'g') = 'N/A' THEN 'not_available' "
    "WHEN " + money_sql("price") + " IS NULL THEN 'unparseable' ELSE 'ok' END AS price_status "
    "FROM listings QUALIFY row_number() OVER (PARTITION BY id, last_scraped) = 1")

# business_category_sets: label set, food labels and food flag per business.
BUSINESS_CATEGORY_SETS_SQL = (
    "SELECT business_id, labels, "
    f"CASE WHEN labels IS NULL THEN NULL ELSE list_sort(list_filter(labels, lambda x: list_contains({_FOOD_LIST}, x))) END AS food_labels, "
    f"coalesce(list_has_any(labels, {_FOOD_LIST}), false) AS is_food "
    "FROM (SELECT business_id, list_sort(list_distinct(string_split(categories, ', '))) AS labels "
    "FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id) = 1)")

# price_request_checks: why a request cannot be fully scored.
PRICE_REQUEST_CHECKS_SQL = (
    "SELECT request_id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' "
    "WHEN bathrooms IS NULL OR bedrooms IS NULL OR beds IS NULL THEN 'missing_rooms' "
    "ELSE 'ok' END AS status FROM price_requests "
    "QUALIFY row_number() OVER (PARTITION BY request_id) = 1")

# Splitting of raw listing lines: fields are a comma plus a run of
# non-comma-non-quote characters or complete quoted spans.
_FIELDS = ("list_transform(regexp_extract_all(',' || line, ',((?:[^,\"]|\"[^\"]*\")*)', 1), "
           "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
           "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")
_QUOTES = "(length(line) - length(replace(line, '\"', '')))"


def _line_field(position: int, type_name: str) -> str:
    text = f"nullif(fields[{position + 1}], '')"
    if type_name in ("string", "money"):
        return text
    sql_type = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}[type_name]
    return f"TRY_CAST({text} AS {sql_type})"


_PARSED_LINES = (
    "parsed AS (SELECT CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})/[^/]*$', 1) AS DATE) "
    "AS last_scraped, " + ", ".join(f"{_line_field(p, t)} AS {n}" for p, n, t in LISTING_FIELDS)
    + f" FROM (SELECT file_name, line, CASE WHEN {_QUOTES} % 2 = 0 THEN {_FIELDS} END AS fields "
    "FROM listing_lines) WHERE length(line) >= 61 AND len(fields) = 62 AND fields[1] <> 'id')")

# clean_listing_lines: cleaned listings parsed from raw export lines.
CLEAN_LISTING_LINES_SQL = (
    f"WITH {_PARSED_LINES}, clean_l AS ({_listing_select('parsed')}) SELECT * FROM clean_l")

_POS = {name: pos + 1 for pos, name, _ in LISTING_FIELDS}

# listing_line_status: why each raw export line is kept or rejected.
LISTING_LINE_STATUS_SQL = (
    f"SELECT file_name, line_no, CAST(CASE WHEN {_QUOTES} % 2 = 0 THEN len(fields) END AS INTEGER) "
    "AS field_count, CASE WHEN length(line) = 0 THEN 'empty' WHEN length(line) < 61 THEN 'short' "
    f"WHEN {_QUOTES} % 2 = 1 THEN 'unbalanced' WHEN fields[1] = 'id' THEN 'header' "
    "WHEN len(fields) <> 62 THEN 'wrong_width' "
    f"WHEN {money_sql('fields[' + str(_POS['price']) + ']')} IS NULL THEN 'no_price' "
    f"WHEN TRY_CAST(nullif(fields[{_POS['latitude']}], '') AS DOUBLE) IS NULL "
    f"OR TRY_CAST(nullif(fields[{_POS['longitude']}], '') AS DOUBLE) IS NULL THEN 'no_coordinates' "
    "ELSE 'ok' END AS status "
    f"FROM (SELECT file_name, line_no, line, CASE WHEN {_QUOTES} % 2 = 0 THEN {_FIELDS} END AS fields "
    "FROM listing_lines) QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1")
