"""Column layouts of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Listing fields kept from the 62-field export, as (raw position, name, type).
# Types are Spark SQL type names; money columns are parsed separately.
LISTING_FIELDS = (
    (0, "id", "bigint"),
    (1, "listing_url", "string"),
    (2, "picture_url", "string"),
    (4, "street", "string"),
    (8, "city", "string"),
    (9, "state", "string"),
    (10, "zipcode", "string"),
    (14, "country", "string"),
    (15, "latitude", "double"),
    (16, "longitude", "double"),
    (18, "property_type", "string"),
    (19, "room_type", "string"),
    (20, "accommodates", "int"),
    (21, "bathrooms", "double"),
    (22, "bedrooms", "double"),
    (23, "beds", "double"),
    (24, "bed_type", "string"),
    (25, "amenities", "string"),
    (27, "price", "money"),
    (28, "weekly_price", "money"),
    (29, "monthly_price", "money"),
    (30, "security_deposit", "money"),
    (31, "cleaning_fee", "money"),
    (43, "number_of_reviews", "int"),
    (46, "review_scores_rating", "double"),
    (47, "review_scores_accuracy", "double"),
    (48, "review_scores_cleanliness", "double"),
    (49, "review_scores_checkin", "double"),
    (50, "review_scores_communication", "double"),
    (51, "review_scores_location", "double"),
    (52, "review_scores_value", "double"),
    (57, "cancellation_policy", "string"),
    (61, "reviews_per_month", "double"),
)

LISTING_EXPORT_WIDTH = 62
LISTING_MIN_LINE_CHARS = 61

MONEY_COLUMNS = ("price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee")

# Cleaned listing columns, in output order.
CLEAN_LISTING_COLUMNS = ("id", "last_scraped") + tuple(name for _, name, _ in LISTING_FIELDS[1:])

# Businesses as read from JSON lines; other keys are ignored.
BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
])

CLEAN_BUSINESS_COLUMNS = ("business_id", "name", "city", "state", "categories", "latitude",
                          "longitude", "review_count", "stars", "is_open")

# Incident reports as the incidents table has them.
INCIDENT_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("index_", T.LongType()),
    T.StructField("event_unique_id", T.StringType()),
    T.StructField("occurrencedate", T.TimestampType()),
    T.StructField("reporteddate", T.TimestampType()),
    T.StructField("premisetype", T.StringType()),
    T.StructField("ucr_code", T.IntegerType()),
    T.StructField("ucr_ext", T.IntegerType()),
    T.StructField("offence", T.StringType()),
    T.StructField("reportedyear", T.IntegerType()),
    T.StructField("reportedmonth", T.StringType()),
    T.StructField("reportedday", T.IntegerType()),
    T.StructField("reporteddayofyear", T.IntegerType()),
    T.StructField("reporteddayofweek", T.StringType()),
    T.StructField("reportedhour", T.IntegerType()),
    T.StructField("occurrenceyear", T.IntegerType()),
    T.StructField("occurrencemonth", T.StringType()),
    T.StructField("occurrenceday", T.IntegerType()),
    T.StructField("occurrencedayofyear", T.IntegerType()),
    T.StructField("occurrencedayofweek", T.StringType()),
    T.StructField("occurrencehour", T.IntegerType()),
    T.StructField("mci", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("hood_id", T.IntegerType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

# The export file has the same columns, but the row id comes last.
INCIDENT_FILE_SCHEMA = T.StructType([*INCIDENT_SCHEMA.fields[1:], INCIDENT_SCHEMA.fields[0]])

# The nine incident fields the jobs use, in the order they are checked.
INCIDENT_REQUIRED = ("premisetype", "offence", "occurrenceyear", "occurrencemonth", "mci",
                     "division", "lat", "long")

CLEAN_INCIDENT_COLUMNS = ("objectid", "premisetype", "offence", "occurrenceyear",
                          "occurrencemonth", "mci", "division", "latitude", "longitude")

# The twelve feature-table columns, in their fixed order.
FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("review_scores_rating", T.DoubleType()),
    T.StructField("review_scores_location", T.DoubleType()),
    T.StructField("num_businesses_in_neighborhood", T.LongType()),
    T.StructField("num_crimes_in_neighborhood", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("avg_business_rating", T.DoubleType()),
])
FEATURE_COLUMNS = tuple(f.name for f in FEATURE_SCHEMA.fields)

_SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
                "string": T.StringType(), "money": T.DecimalType(12, 2)}

# Cleaned listings: id, scrape date, then the kept export fields.
CLEAN_LISTING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("last_scraped", T.DateType())]
    + [T.StructField(name, _SPARK_TYPES[kind]) for _, name, kind in LISTING_FIELDS[1:]])

CLEAN_BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("is_open", T.LongType()),
])

CLEAN_INCIDENT_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("premisetype", T.StringType()),
    T.StructField("offence", T.StringType()),
    T.StructField("occurrenceyear", T.IntegerType()),
    T.StructField("occurrencemonth", T.StringType()),
    T.StructField("mci", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
