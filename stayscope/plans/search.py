"""Searching listings by neighbourhood criteria.

A search gives three open ranges: nearby incident count, mean nearby
business rating and the listing's own review rating. Bounds are strict, so
a value equal to a bound never matches; a NULL bound leaves that side open.
Only complete feature rows priced below the price cap take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.plans.features import complete_features

# Example bounds of a search: incidents, mean business rating, review rating.
EXAMPLE_CRIMES = (2000.0, 2600.0)
EXAMPLE_BUSINESS_RATING = (4.0, 5.0)
EXAMPLE_REVIEW_RATING = (90.0, 100.0)

# Salt fan-out for the shuffled form of the batch search.
SEARCH_SALTS = 64

_RANGED = (("num_crimes_in_neighborhood", "min_crimes", "max_crimes"),
           ("avg_business_rating", "min_business_rating", "max_business_rating"),
           ("review_scores_rating", "min_review_rating", "max_review_rating"))


def _inside(value: Column, low, high) -> Column:
    low = low if isinstance(low, Column) else F.lit(low)
    high = high if isinstance(high, Column) else F.lit(high)
    return (low.isNull() | (value > low)) & (high.isNull() | (value < high))


def search_listings(features: DataFrame,
                    crimes: tuple[float | None, float | None] = EXAMPLE_CRIMES,
                    business_rating: tuple[float | None, float | None] = EXAMPLE_BUSINESS_RATING,
                    review_rating: tuple[float | None, float | None] = EXAMPLE_REVIEW_RATING,
                    max_price: float | None = 1000.0) -> DataFrame:
    """Feature rows strictly inside all three ranges; unordered, columns unchanged."""
    cond = (_inside(F.col("num_crimes_in_neighborhood"), *crimes)
            & _inside(F.col("avg_business_rating"), *business_rating)
            & _inside(F.col("review_scores_rating"), *review_rating))
    return complete_features(features, max_price).where(cond)


def _rating_bucket(value: Column) -> Column:
    """Coarse, monotone bucket of a review rating: tens, with two overflow buckets."""
    return F.floor(F.least(F.greatest(value / 10, F.lit(-1.0)), F.lit(10.0))).cast("int")


def batch_search(features: DataFrame, searches: DataFrame,
                 max_price: float | None = 1000.0) -> DataFrame:
    """Every saved search against every complete feature row at once.

    A range condition is not an equi-join, so each search is exploded to the
    review-rating buckets its range can reach (at most 12), and feature rows
    join the searches of their own bucket; the strict range tests run on the
    candidates. A rating strictly inside a range always lies in a bucket the
    range reaches, since the bucket is a monotone function of the rating.

    Feature rows are dealt by id over ``SEARCH_SALTS`` parts of each bucket and
    the searches repeated for each, so that the dozen buckets do not become a
    dozen tasks. Spark broadcasts the searches where their size allows.
    """
    rows = complete_features(features, max_price).select(
        "id", "num_crimes_in_neighborhood", "avg_business_rating", "review_scores_rating", "price")
    low = _rating_bucket(F.coalesce(F.col("min_review_rating"), F.lit(-1e308)))
    high = _rating_bucket(F.coalesce(F.col("max_review_rating"), F.lit(1e308)))
    reach = searches.select(
        "search_id", *[c for _, lo, hi in _RANGED for c in (lo, hi)],
        F.explode(F.when(low <= high, F.sequence(low, high))
                  .otherwise(F.array().cast("array<int>"))).alias("_bucket"))
    rows = rows.withColumn("_bucket", _rating_bucket(F.col("review_scores_rating")))

    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(SEARCH_SALTS)).cast("int"))
    reach = reach.withColumn("_salt", F.explode(F.array(*map(F.lit, range(SEARCH_SALTS)))))
    joined = rows.join(reach, ["_bucket", "_salt"])
    cond = F.lit(True)
    for value, lo, hi in _RANGED:
        cond = cond & _inside(F.col(value), F.col(lo), F.col(hi))
    return joined.where(cond).select(
        "search_id", "id", "num_crimes_in_neighborhood", "avg_business_rating",
        "review_scores_rating", "price")
