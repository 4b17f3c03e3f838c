"""Cleaning of listings, businesses, incidents and price requests.

Every function takes and returns DataFrames; nothing is collected. Each
cleaned table holds one row per key: exact repeats in the input collapse with
one keyed shuffle, and the filters run before it so that Catalyst pushes them
into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.categories import FOOD_LABELS, food_labels, has_food_label, label_set
from stayscope.functions.csvline import has_unmatched_quote, split_fields
from stayscope.functions.money import money_status, parse_money
from stayscope.schemas import (
    CLEAN_BUSINESS_COLUMNS,
    CLEAN_INCIDENT_COLUMNS,
    CLEAN_LISTING_COLUMNS,
    INCIDENT_REQUIRED,
    LISTING_EXPORT_WIDTH,
    LISTING_FIELDS,
    LISTING_MIN_LINE_CHARS,
    MONEY_COLUMNS,
)

# Default region and code of the in-city businesses.
CITY = "Toronto"
STATE = "ON"
CITY_CODE = "TNT"

# The scrape date is the folder of each export file: <city>/<date>/listings-....csv
_SCRAPE_DATE = r"(\d{4}-\d{2}-\d{2})/[^/]*$"


# ---------------------------------------------------------------- listings


def clean_listings(listings: DataFrame, one_per_scrape: bool = True) -> DataFrame:
    """Listings with a usable price and coordinates, one row per (id, last_scraped).

    Money columns become ``decimal(12,2)`` (NULL when not a plain amount), a
    missing ``reviews_per_month`` becomes 0 and every other column is kept as
    given. Rows are not merged across scrapes. ``one_per_scrape=False`` skips
    the de-duplication, for callers that keep one row per id anyway.
    """
    columns = []
    for name in CLEAN_LISTING_COLUMNS:
        if name in MONEY_COLUMNS:
            columns.append(parse_money(name).alias(name))
        elif name == "reviews_per_month":
            columns.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        else:
            columns.append(F.col(name))
    cleaned = (listings.select(*columns)
               .where(F.col("price").isNotNull()
                      & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return cleaned.dropDuplicates(["id", "last_scraped"]) if one_per_scrape else cleaned


def current_listings(cleaned: DataFrame) -> DataFrame:
    """The newest cleaned scrape of every listing id.

    A ``row_number`` over id ordered by scrape date; Spark plans the ``= 1``
    filter as a group limit applied before the shuffle as well as after it,
    so only one row per id and map task crosses the network. Rows equal in
    (id, last_scraped) are copies, so the input need not be de-duplicated
    first: the window keeps one of them.
    """
    newest = Window.partitionBy("id").orderBy(F.col("last_scraped").desc())
    return (cleaned.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def upsert_newest(standing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge a delivery of cleaned scrapes into a standing current-listing table.

    A delivered row replaces the standing row of its id only when its scrape
    date is later, so replaying a delivery changes nothing.
    """
    return current_listings(standing.unionByName(delivered))


def listing_fields(line: Column | str) -> Column:
    """The 62 fields of a listing export line (NULL for an unmatched quote)."""
    return split_fields(line)


def scrape_date(file_name: Column | str) -> Column:
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(file_name, _SCRAPE_DATE, 1), "yyyy-MM-dd")


def _typed_field(fields: Column, position: int, type_name: str) -> Column:
    text = F.nullif(F.get(fields, position), F.lit(""))
    if type_name in ("string", "money"):
        return text
    return text.try_cast(type_name)


def _typed_listing(rows: DataFrame) -> DataFrame:
    """Typed listing columns from (last_scraped, _f) rows of 62 text fields."""
    columns = {name: _typed_field(F.col("_f"), pos, type_name).alias(name)
               for pos, name, type_name in LISTING_FIELDS}
    columns["last_scraped"] = F.col("last_scraped")
    return rows.select(*[columns[name] for name in CLEAN_LISTING_COLUMNS])


def parse_listing_records(records: DataFrame) -> DataFrame:
    """Typed listing rows from whole export records (file_name, fields).

    Headers (first field ``id``) are dropped wherever they occur; records are
    already of width 62. Money columns stay as text for :func:`clean_listings`.
    """
    rows = records.select(scrape_date("file_name").alias("last_scraped"),
                          F.col("fields").alias("_f"))
    return _typed_listing(rows.where(F.get(F.col("_f"), 0) != "id"))


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Raw export lines to typed listing rows, before listing cleaning.

    A line is dropped when it is shorter than 61 characters, has an unmatched
    quote, does not have exactly 62 fields or is a header (first field
    ``id``), wherever it occurs. Lines are never joined, so a record broken by
    a line break is lost. Empty fields are NULL; numbers that do not parse are
    NULL; money columns stay as text for :func:`clean_listings`.
    """
    with_fields = lines.select(
        scrape_date("file_name").alias("last_scraped"),
        F.col("line"),
        listing_fields("line").alias("_f"),
    )
    valid = with_fields.where(
        (F.length("line") >= LISTING_MIN_LINE_CHARS)
        & (F.size("_f") == LISTING_EXPORT_WIDTH)
        & (F.get(F.col("_f"), 0) != "id"))
    return _typed_listing(valid)


def clean_listing_lines(lines: DataFrame) -> DataFrame:
    """Cleaned listings straight from raw export lines (file_name, line)."""
    return clean_listings(parse_listing_lines(lines))


def listing_line_status(lines: DataFrame, one_per_line: bool = True) -> DataFrame:
    """Why each raw export line is kept ('ok') or rejected.

    Statuses, first match wins: empty, short, unbalanced, header,
    wrong_width, no_price, no_coordinates, ok. ``field_count`` is NULL when a
    quote is unmatched. Lines read straight from files carry no line number
    (``line_no`` is NULL); pass ``one_per_line=False`` to keep all of them.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("long"))
    fields = listing_fields("line")
    positions = {name: pos for pos, name, _ in LISTING_FIELDS}
    price = F.get(fields, positions["price"])
    lat = F.nullif(F.get(fields, positions["latitude"]), F.lit("")).try_cast("double")
    lon = F.nullif(F.get(fields, positions["longitude"]), F.lit("")).try_cast("double")
    status = (F.when(F.length("line") == 0, F.lit("empty"))
              .when(F.length("line") < LISTING_MIN_LINE_CHARS, F.lit("short"))
              .when(has_unmatched_quote("line"), F.lit("unbalanced"))
              .when(F.get(fields, 0) == "id", F.lit("header"))
              .when(F.size(fields) != LISTING_EXPORT_WIDTH, F.lit("wrong_width"))
              .when(parse_money(price).isNull(), F.lit("no_price"))
              .when(lat.isNull() | lon.isNull(), F.lit("no_coordinates"))
              .otherwise(F.lit("ok")))
    report = lines.select(
        "file_name", "line_no",
        F.when(~has_unmatched_quote("line"), F.size(fields)).cast("int").alias("field_count"),
        status.alias("status"))
    return report.dropDuplicates(["file_name", "line_no"]) if one_per_line else report


def listing_prices(listings: DataFrame) -> DataFrame:
    """Each scrape's price text, parsed amount and status, one row per (id, last_scraped)."""
    return (listings.select(
        "id", "last_scraped",
        F.col("price").alias("price_text"),
        parse_money("price").alias("price"),
        money_status("price").alias("price_status"))
        .dropDuplicates(["id", "last_scraped"]))


# ---------------------------------------------------------------- businesses


def clean_businesses(businesses: DataFrame, city: str = CITY, state: str = STATE,
                     labels: tuple[str, ...] = FOOD_LABELS,
                     city_code: str = CITY_CODE) -> DataFrame:
    """In-city food businesses with coordinates and stars, one row per business_id.

    City and state match exactly (case and white space count). A business
    needs at least one category label exactly equal to a wanted label;
    closed businesses stay. The city becomes ``city_code`` and categories the
    sorted set of distinct labels.
    """
    wanted = F.array(*[F.lit(label) for label in labels])
    category_set = label_set("categories")
    kept = businesses.where(
        (F.col("city") == city) & (F.col("state") == state)
        & F.col("categories").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("stars").isNotNull()
        & F.coalesce(F.arrays_overlap(category_set, wanted), F.lit(False)))
    columns = {name: F.col(name) for name in CLEAN_BUSINESS_COLUMNS}
    columns["city"] = F.lit(city_code).alias("city")
    columns["categories"] = category_set.alias("categories")
    return (kept.dropDuplicates(["business_id"])
            .select(*[columns[name] for name in CLEAN_BUSINESS_COLUMNS]))


def business_category_sets(businesses: DataFrame) -> DataFrame:
    """Label set, food labels and food flag of every business."""
    labels = label_set("categories")
    return (businesses.select("business_id", "categories")
            .dropDuplicates(["business_id"])
            .select("business_id", labels.alias("labels"))
            .select("business_id", "labels",
                    food_labels("labels").alias("food_labels"),
                    has_food_label("labels").alias("is_food")))


# ---------------------------------------------------------------- incidents


def _present(name: str, dtype: str) -> Column:
    col = F.col(name)
    return col.isNotNull() & (col != "") if dtype == "string" else col.isNotNull()


def _required_checks(incidents: DataFrame) -> list[tuple[str, Column]]:
    types = dict(incidents.dtypes)
    return [(name, _present(name, types[name])) for name in INCIDENT_REQUIRED]


def clean_incidents(incidents: DataFrame, also: tuple[str, ...] = (),
                    keys: tuple[str, ...] = ("objectid",)) -> DataFrame:
    """Incident reports whose nine used fields are present, one row per objectid.

    ``also`` names further columns to keep. Copies of a report are equal
    throughout, so ``keys`` may add a stream's event time, with which the
    stream forgets old reports.

    Text is not trimmed, division 'NSA' and coordinates (0, 0) stay, and late
    reports are kept. ``lat``/``long`` become ``latitude``/``longitude``.
    """
    checks = _required_checks(incidents)
    complete = reduce(lambda a, b: a & b, [c for _, c in checks]) & F.col("objectid").isNotNull()
    return (incidents.where(complete)
            .dropDuplicates([*keys])
            .select(*[F.col(c) for c in CLEAN_INCIDENT_COLUMNS[:7]],
                    F.col("lat").alias("latitude"), F.col("long").alias("longitude"), *also))


def incident_rejects(incidents: DataFrame) -> DataFrame:
    """Reports cleaning drops, with the first missing field that dropped each."""
    checks = _required_checks(incidents)
    reason = reduce(lambda acc, nc: acc.when(~nc[1], F.lit(nc[0])),
                    checks[1:], F.when(~checks[0][1], F.lit(checks[0][0])))
    return (incidents.select("objectid", reason.alias("reason"))
            .where(F.col("reason").isNotNull() & F.col("objectid").isNotNull())
            .dropDuplicates(["objectid"]))


# ---------------------------------------------------------------- price requests


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (client retries repeat whole rows)."""
    return requests.dropDuplicates(["request_id"])


def price_request_checks(requests: DataFrame) -> DataFrame:
    """Whether each request can be fully scored: no_coordinates, missing_rooms or ok."""
    status = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(),
                     F.lit("no_coordinates"))
              .when(F.col("bathrooms").isNull() | F.col("bedrooms").isNull()
                    | F.col("beds").isNull(), F.lit("missing_rooms"))
              .otherwise(F.lit("ok")))
    return distinct_requests(requests).select("request_id", status.alias("status"))
