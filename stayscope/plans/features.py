"""Neighbourhood features of listings: radius joins and their aggregates.

Dense spots are the scaling hazard: one downtown intersection can hold a
large share of all incident reports. Aggregating jobs therefore never join
raw rows. The right side is first collapsed to one row per distinct point
(and group), carrying a count and sums; partial aggregation before that
shuffle turns even a hot point into a single row per map task. The radius
join then adds up distinct points only, by running sums over strips of the
map, and per-listing totals are sums of the carried counts.

Businesses and incidents are unioned into one weighted point table, so a
single grid join and a single aggregation by listing id produce every
neighbourhood feature at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.geo import NEIGHBOURHOOD_KM
from stayscope.operators.radius import radius_join, radius_sums, without_close_point
from stayscope.schemas import FEATURE_COLUMNS

_POINT = ["latitude", "longitude"]


# ---------------------------------------------------------------- weighted points


def business_points(businesses: DataFrame, open_only: bool = False) -> DataFrame:
    """Cleaned businesses collapsed to (latitude, longitude, n_businesses, stars_sum)."""
    if open_only:
        businesses = businesses.where(F.col("is_open") == 1)
    return businesses.groupBy(*_POINT).agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("stars").alias("stars_sum"))


def incident_points(incidents: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned incidents collapsed to (latitude, longitude, *by, n_crimes)."""
    return incidents.groupBy(*_POINT, *by).agg(F.count(F.lit(1)).alias("n_crimes"))


def neighbourhood_points(businesses: DataFrame, incidents: DataFrame) -> DataFrame:
    """One weighted point table for businesses and incidents together."""
    b = business_points(businesses).select(
        *_POINT, "n_businesses", "stars_sum", F.lit(0).cast("long").alias("n_crimes"))
    i = incident_points(incidents).select(
        *_POINT, F.lit(0).cast("long").alias("n_businesses"),
        F.lit(None).cast("double").alias("stars_sum"), "n_crimes")
    return b.unionByName(i)


# ---------------------------------------------------------------- per-listing totals


def neighbourhood_totals(listings: DataFrame, businesses: DataFrame, incidents: DataFrame,
                         km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """(id, num_businesses, stars_sum, num_crimes) for listings with anything in range."""
    return totals_from_points(listings, neighbourhood_points(businesses, incidents), km)


def totals_from_points(listings: DataFrame, points: DataFrame,
                       km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Per-listing sums of weighted points (n_businesses, stars_sum, n_crimes) within ``km``."""
    sums = ("n_businesses", "stars_sum", "n_crimes")
    pairs = radius_sums(listings.select("id", *_POINT), points.select(*_POINT, *sums), km, sums)
    return pairs.groupBy("id").agg(
        F.sum("n_businesses").alias("num_businesses"),
        F.sum("stars_sum").alias("stars_sum"),
        F.sum("n_crimes").alias("num_crimes"))


def feature_table(listings: DataFrame, businesses: DataFrame, incidents: DataFrame,
                  km: float = NEIGHBOURHOOD_KM, how: str = "inner") -> DataFrame:
    """The price model's feature table, one row per current listing.

    ``how='inner'`` keeps listings with at least one business and one
    incident in range; ``how='left'`` keeps every listing, with zero counts
    and a NULL mean rating where nothing is in range.
    """
    return features_from_totals(listings, neighbourhood_totals(listings, businesses, incidents, km),
                                how)


def features_from_totals(listings: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Feature rows of listings from their (id, num_businesses, stars_sum, num_crimes) totals."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if how == "inner":
        totals = totals.where((F.col("num_businesses") > 0) & (F.col("num_crimes") > 0))
    base = listings.select("id", "latitude", "longitude", "bathrooms", "bedrooms", "beds",
                           "review_scores_rating", "review_scores_location",
                           F.col("price").cast("double").alias("price"))
    joined = base.join(totals, "id", how)
    n_bus = F.coalesce(F.col("num_businesses"), F.lit(0)).cast("long")
    return joined.select(
        "id", "latitude", "longitude", "bathrooms", "bedrooms", "beds",
        "review_scores_rating", "review_scores_location",
        n_bus.alias("num_businesses_in_neighborhood"),
        F.coalesce(F.col("num_crimes"), F.lit(0)).cast("long").alias("num_crimes_in_neighborhood"),
        "price",
        F.when(n_bus > 0, F.col("stars_sum") / n_bus).alias("avg_business_rating"),
    ).select(*FEATURE_COLUMNS)


def complete_features(features: DataFrame, max_price: float | None = 1000.0) -> DataFrame:
    """Feature rows with no NULL column and, by default, price below ``max_price``."""
    kept = features.dropna(how="any", subset=list(FEATURE_COLUMNS))
    if max_price is not None:
        kept = kept.where(F.col("price") < max_price)
    return kept


# ---------------------------------------------------------------- pairs


def listing_business_pairs(listings: DataFrame, businesses: DataFrame,
                           km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Every (listing id, business_id) within ``km``, with the distance."""
    return radius_join(listings.select("id", *_POINT),
                       businesses.select("business_id", *_POINT), km)


def listing_incident_pairs(listings: DataFrame, incidents: DataFrame,
                           km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Every (listing id, objectid) within ``km``, with the distance.

    The output itself is large near a hot point: every listing near it pairs
    with every report there. The join is keyed by grid cell and deals the
    reports of each cell over several tasks.
    """
    return radius_join(listings.select("id", *_POINT),
                       incidents.select("objectid", *_POINT), km)


# ---------------------------------------------------------------- per-listing statistics


def business_stats(listings: DataFrame, businesses: DataFrame, km: float = NEIGHBOURHOOD_KM,
                   open_only: bool = False) -> DataFrame:
    """(id, num_businesses, avg_business_rating) for every listing (0 and NULL if none)."""
    pairs = radius_sums(listings.select("id", *_POINT), business_points(businesses, open_only), km,
                        ("n_businesses", "stars_sum"))
    totals = pairs.groupBy("id").agg(F.sum("n_businesses").alias("n"),
                                     F.sum("stars_sum").alias("s"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (listings.select("id").join(totals, "id", "left")
            .select("id", n.alias("num_businesses"),
                    F.when(n > 0, F.col("s") / n).alias("avg_business_rating")))


def incident_counts(listings: DataFrame, incidents: DataFrame,
                    km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """(id, num_crimes) for every listing (0 if none)."""
    pairs = radius_sums(listings.select("id", *_POINT), incident_points(incidents), km, ("n_crimes",))
    totals = pairs.groupBy("id").agg(F.sum("n_crimes").alias("n"))
    return (listings.select("id").join(totals, "id", "left")
            .select("id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("num_crimes")))


def incident_counts_by(listings: DataFrame, incidents: DataFrame, by: str,
                       km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """(id, by, num_crimes) for each listing and group value with any incident in range."""
    pairs = radius_sums(listings.select("id", *_POINT), incident_points(incidents, (by,)), km,
                        ("n_crimes",))
    return pairs.groupBy("id", by).agg(F.sum("n_crimes").cast("long").alias("num_crimes"))


def incident_trend(by_year: DataFrame) -> DataFrame:
    """Year-over-year change of per-listing incident counts.

    Input: (id, occurrenceyear, num_crimes) for years with any incident.
    Output adds ``previous_year_crimes`` (the count of the calendar year
    before, 0 when that year had none) and ``change``. A window over each
    listing's few years does it without another join.
    """
    ordered = Window.partitionBy("id").orderBy("occurrenceyear")
    before_year = F.lag("occurrenceyear").over(ordered)
    before_count = F.lag("num_crimes").over(ordered)
    previous = F.when(before_year == F.col("occurrenceyear") - 1, before_count) \
        .otherwise(F.lit(0)).cast("long")
    return (by_year.withColumn("previous_year_crimes", previous)
            .withColumn("change", F.col("num_crimes") - F.col("previous_year_crimes")))


def listings_without_businesses(listings: DataFrame, businesses: DataFrame,
                                km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Listings with no business within ``km`` (those the inner table loses).

    Most listings have a business close by in their own small cell; only the
    surroundings of the others are searched.
    """
    points = business_points(businesses).select(*_POINT, "n_businesses")
    unsettled = without_close_point(listings.select("id", *_POINT, "price"), points, km)
    near = radius_sums(unsettled.select("id", *_POINT), points, km, ("n_businesses",)).select("id")
    return (unsettled.join(near, "id", "left_anti")
            .select("id", "latitude", "longitude", F.col("price").cast("double").alias("price")))


def neighbour_prices(listings: DataFrame, km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """(id, num_neighbours, mean_neighbour_price) over other listings within ``km``.

    Listings are collapsed to distinct points with a count and an exact
    decimal price sum; a listing's own point is always in range, so its own
    count and price are subtracted afterwards. Listings sharing coordinates
    count each other.
    """
    points = listings.groupBy(*_POINT).agg(
        F.count(F.lit(1)).alias("n_here"), F.sum("price").alias("price_here"))
    pairs = radius_sums(listings.select("id", *_POINT), points, km, ("n_here", "price_here"))
    totals = pairs.groupBy("id").agg(F.sum("n_here").alias("n"),
                                     F.sum("price_here").alias("s"))
    joined = listings.select("id", "price").join(totals, "id", "left")
    others = (F.coalesce(F.col("n"), F.lit(1)) - 1).cast("long")
    other_sum = (F.col("s") - F.col("price")).cast("double")
    return joined.select("id", others.alias("num_neighbours"),
                         F.when(others > 0, other_sum / others).alias("mean_neighbour_price"))
