"""Profiling the feature table: maxima and distinct counts per feature.

The profile is how the fixed scaling divisors were chosen. The nine columns
are unpivoted to (feature, value) rows and grouped by feature. Spark plans
the exact distinct count in two steps: a shuffle on (feature, value), which
spreads every feature's values over all tasks, then a partial count per
task, so no task ever holds all values of one feature. The approximate form
uses HyperLogLog++ sketches merged map-side and needs a single small shuffle.

The drift report sets the features of price requests against the range that
the model was trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.plans.features import complete_features
from stayscope.plans.scoring import MODEL_NAMES, REQUEST_FEATURE_COLUMNS

PROFILE_FEATURES = ("bathrooms", "bedrooms", "beds", "review_scores_rating",
                    "review_scores_location", "num_businesses_in_neighborhood",
                    "num_crimes_in_neighborhood", "price", "avg_business_rating")

# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.01


def _feature_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """(feature, value) of all rows, and one NULL per feature, so that none is ever missing."""
    values = (rows.select(*[F.col(c).cast("double").alias(c) for c in names])
              .unpivot([], list(names), "feature", "value"))
    every = rows.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("feature"),
        F.lit(None).cast("double").alias("value"))
    return values.unionByName(every)


def feature_profile(features: DataFrame, approximate: bool = False,
                    max_price: float | None = 1000.0) -> DataFrame:
    """(feature, max_value, distinct_values, rows) over complete feature rows."""
    long = _feature_values(complete_features(features, max_price), PROFILE_FEATURES)
    distinct = (F.approx_count_distinct("value", APPROX_RSD) if approximate
                else F.count_distinct("value"))
    return long.groupBy("feature").agg(
        F.max("value").alias("max_value"),
        distinct.cast("long").alias("distinct_values"),
        F.count("value").alias("rows"))


def feature_drift(features: DataFrame, request_feats: DataFrame,
                  max_price: float | None = 1000.0) -> DataFrame:
    """Per model input: its range in training and how many requests lie outside.

    Both sides hold undivided values. The training side is one row per feature,
    small enough to send to every task.
    """
    names = REQUEST_FEATURE_COLUMNS[1:]
    ranges = []
    for name in names:
        value = F.col(MODEL_NAMES.get(name, name)).cast("double")
        ranges.append(F.struct(
            F.lit(name).alias("feature"), F.min(value).alias("training_min"),
            F.max(value).alias("training_max"), F.avg(value).alias("training_mean")))
    trained = complete_features(features, max_price).agg(F.array(*ranges).alias("ranges")) \
        .select(F.inline("ranges"))
    outside = (F.col("value") < F.col("training_min")) | (F.col("value") > F.col("training_max"))
    return (_feature_values(request_feats, names).join(F.broadcast(trained), "feature")
            .groupBy("feature", "training_min", "training_max", "training_mean")
            .agg(F.count("value").alias("requests"), F.avg("value").alias("request_mean"),
                 F.count_if(outside).alias("outside")))
