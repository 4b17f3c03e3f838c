"""Training and evaluating the price models with Spark ML.

Every model is a ``PipelineModel`` of three stages: assemble the eight raw
features in their fixed order, divide each by its fixed maximum, regress.
Saving the pipeline saves the scaling with the model, so prediction feeds it
raw neighbourhood features exactly like training did.

The train/test split is a key hash of the listing id (seed 11, 80/20): it is
random with respect to the features, each example lands in exactly one part,
and a rerun or a recomputed partition assigns the same parts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import ElementwiseProduct, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.operators.sampling import hash_split
from stayscope.plans.features import complete_features

# The model's eight features in their fixed order, and the fixed maxima each
# is divided by before training (no centring, no clipping).
FEATURE_ORDER = ("bathrooms", "bedrooms", "beds", "review_scores_rating",
                 "review_scores_location", "num_businesses_in_neighborhood",
                 "num_crimes_in_neighborhood", "avg_business_rating")
FEATURE_DIVISORS = (12.5, 13.0, 16.0, 100.0, 10.0, 3045.0, 28133.0, 4.5)

LABEL = "price"
MAX_PRICE = 1000.0
SPLIT_SEED = 11
TRAIN_FRACTION = 0.8

# Partitions of the cached training rows, one short row per listing; pass more for
# hundreds of millions of listings.
TRAINING_PARTITIONS = 16

ALGORITHMS = ("linear", "tree", "forest", "boosted")

# Positions in FEATURE_ORDER left to the model, by what is left out.
FEATURE_SETS = {
    "all": (0, 1, 2, 3, 4, 5, 6, 7),
    "without_incidents": (0, 1, 2, 3, 4, 5, 7),
    "without_businesses": (0, 1, 2, 3, 4, 6),
    "without_neighbourhood": (0, 1, 2, 3, 4),
}

# Gradient-descent settings of the linear model fitted by plain SGD.
SGD_ITERATIONS = 100_000
SGD_STEP = 6e-8
SGD_TOLERANCE = 1e-3

_METRICS_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("mse", T.DoubleType()),
])


def training_examples(features: DataFrame, max_price: float | None = MAX_PRICE) -> DataFrame:
    """Complete feature rows as (id, label, f0..f7), features divided by their maxima."""
    rows = complete_features(features, max_price)
    return rows.select(
        "id", F.col(LABEL).alias("label"),
        *[(F.col(name) / divisor).alias(f"f{i}")
          for i, (name, divisor) in enumerate(zip(FEATURE_ORDER, FEATURE_DIVISORS))])


def split_parts(features: DataFrame, max_price: float | None = MAX_PRICE,
                seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Complete feature rows with a 'part' column, 'train' or 'test'."""
    return hash_split(complete_features(features, max_price), "id", train_fraction, seed)


def _cached_parts(features: DataFrame, partitions: int) -> DataFrame:
    """The split rows, cached for the learners' repeated passes.

    Learners iterate over their input many times, with a fixed cost per
    partition and pass, so the rows are shuffled into few partitions. The joins
    before keep their own number.
    """
    return split_parts(features).repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK)


def regressor(algorithm: str):
    """The estimator of one algorithm, with its fixed settings."""
    common = {"featuresCol": "features", "labelCol": LABEL, "predictionCol": "prediction"}
    if algorithm == "linear":
        return LinearRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                                solver="normal", standardization=False, **common)
    if algorithm == "tree":
        return DecisionTreeRegressor(impurity="variance", maxDepth=5, maxBins=32, **common)
    if algorithm == "forest":
        return RandomForestRegressor(numTrees=30, featureSubsetStrategy="onethird",
                                     impurity="variance", maxDepth=4, maxBins=32,
                                     bootstrap=True, seed=SPLIT_SEED, **common)
    if algorithm == "boosted":
        return GBTRegressor(lossType="squared", maxIter=10, maxDepth=5, stepSize=0.1,
                            maxBins=32, seed=SPLIT_SEED, **common)
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def price_stages(estimator: Estimator) -> list:
    """Assemble raw features, scale them by the fixed divisors, regress."""
    return [
        VectorAssembler(inputCols=list(FEATURE_ORDER), outputCol="raw_features",
                        handleInvalid="error"),
        ElementwiseProduct(scalingVec=Vectors.dense([1.0 / d for d in FEATURE_DIVISORS]),
                           inputCol="raw_features", outputCol="features"),
        estimator,
    ]


def fitted(estimator: Estimator, train: DataFrame) -> PipelineModel:
    """The scaling and regression stages fitted on the rows.

    Without any row every weight is 0, so the model prices everything at 0.
    """
    if train.isEmpty():
        return linear_model([0.0] * len(FEATURE_ORDER))
    return Pipeline(stages=price_stages(estimator)).fit(train)


def _squared_errors(model: PipelineModel, parts: DataFrame) -> DataFrame:
    return model.transform(parts).select(
        "part", F.pow(F.col(LABEL) - F.col("prediction"), 2).alias("sq"))


def part_metrics(model: PipelineModel, parts: DataFrame) -> DataFrame:
    """(split, rows, mse) for the train and test parts; the error of an empty part is NULL."""
    errors = _squared_errors(model, parts)
    sizes = [F.struct(F.lit(part).alias("split"), F.count_if(F.col("part") == part).alias("rows"),
                      F.avg(F.when(F.col("part") == part, F.col("sq"))).alias("mse")) for part in ("train", "test")]
    return errors.agg(F.array(*sizes).alias("parts")).select(F.inline("parts"))


def fit_model(features: DataFrame, algorithm: str, model_path: str | None = None,
              partitions: int = TRAINING_PARTITIONS) -> PipelineModel:
    """Fit one algorithm on the train part of the split and save it when a path is given."""
    parts = _cached_parts(features, partitions)
    try:
        model = fitted(regressor(algorithm), parts.where(F.col("part") == "train"))
    finally:
        parts.unpersist()
    if model_path:
        model.write().save(model_path)
    return model


def fit_and_evaluate(features: DataFrame, algorithm: str, model_path: str | None = None,
                     partitions: int = TRAINING_PARTITIONS) -> tuple[PipelineModel, DataFrame]:
    """Fit one algorithm on the train part; return the model and its metrics.

    The split rows are persisted while the model trains (tree learners scan
    them many times) and released once the two metric rows are computed. The
    model is saved to ``model_path`` when one is given.
    """
    spark = features.sparkSession
    parts = _cached_parts(features, partitions)
    try:
        model = fitted(regressor(algorithm), parts.where(F.col("part") == "train"))
        metrics = part_metrics(model, parts).collect()
    finally:
        parts.unpersist()
    if model_path:
        model.write().save(model_path)
    return model, spark.createDataFrame(
        [(r["split"], r["rows"], r["mse"]) for r in metrics], _METRICS_SCHEMA)


def compare_models(features: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Held-out error of every algorithm and of the mean-price baseline on one split."""
    spark = features.sparkSession
    parts = _cached_parts(features, partitions)
    try:
        train = parts.where(F.col("part") == "train")
        test = parts.where(F.col("part") == "test")
        stats = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                          F.avg(LABEL).alias("mean_label")).collect()
        by_part = {r["part"]: r for r in stats}
        n_train = by_part["train"]["n"] if "train" in by_part else 0
        n_test = by_part["test"]["n"] if "test" in by_part else 0
        mean_label = by_part["train"]["mean_label"] if "train" in by_part else None
        results = []
        baseline = test.agg(F.avg(F.pow(F.col(LABEL) - F.lit(mean_label), 2))).first()[0]
        results.append(("mean", n_train, n_test, baseline))
        for algorithm in ALGORITHMS:
            model = fitted(regressor(algorithm), train)
            mse = model.transform(test).agg(
                F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).first()[0]
            results.append((algorithm, n_train, n_test, mse))
    finally:
        parts.unpersist()
    schema = "algorithm string, train_rows bigint, test_rows bigint, test_mse double"
    return spark.createDataFrame(results, schema)


# ---------------------------------------------------------------- plain gradient descent


_PAIRS = [(i, j) for i in range(len(FEATURE_ORDER)) for j in range(i, len(FEATURE_ORDER))]


def gram_products() -> list[Column]:
    """Per example: the products of its features with each other, then with its label."""
    f = [F.col(f"f{i}") for i in range(len(FEATURE_ORDER))]
    return [f[i] * f[j] for i, j in _PAIRS] + [x * F.col("label") for x in f]


def gram_of(sums: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """X'X and X'y from the sums of :func:`gram_products`."""
    gram = np.zeros((len(FEATURE_ORDER), len(FEATURE_ORDER)))
    for (i, j), total in zip(_PAIRS, sums):
        gram[i, j] = gram[j, i] = total or 0.0
    return gram, np.array([total or 0.0 for total in sums[len(_PAIRS):]])


def gram_statistics(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, X'y and n of the scaled examples, in one distributed aggregate.

    The gradient of the squared loss depends on the data only through these
    8 x 8 and 8 x 1 sums, so any number of descent steps needs one pass.
    """
    *sums, n = examples.agg(*map(F.sum, gram_products()), F.count(F.lit(1))).first()
    return *gram_of(sums), int(n)


def sgd_weights(gram: np.ndarray, xty: np.ndarray, n: int,
                iterations: int = SGD_ITERATIONS, step: float = SGD_STEP,
                tolerance: float = SGD_TOLERANCE) -> np.ndarray:
    """Full-batch gradient descent without intercept, step ``step / sqrt(t)``.

    Stops after step t >= 2 once the change of the weights is below
    ``tolerance * max(|w|, 1)``.
    """
    w = np.zeros(len(xty))
    if n == 0:
        return w
    g_mat, g_vec = gram / n, xty / n
    for t in range(1, iterations + 1):
        updated = w - (step / math.sqrt(t)) * (g_mat @ w - g_vec)
        converged = t >= 2 and np.linalg.norm(updated - w) < tolerance * max(
            np.linalg.norm(updated), 1.0)
        w = updated
        if converged:
            break
    return w


def linear_model(weights: Sequence[float]) -> PipelineModel:
    """The model with one given weight per scaled feature and no intercept.

    It takes raw features and is saved and loaded like a fitted pipeline.
    """
    terms = " + ".join(f"{name} / {divisor}D * ({float(weight)!r}D)" for name, divisor, weight
                       in zip(FEATURE_ORDER, FEATURE_DIVISORS, weights))
    return PipelineModel([SQLTransformer(
        statement=f"SELECT *, {terms} AS prediction FROM __THIS__")])


def fit_linear_sgd(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """(feature, weight) of the no-intercept linear model fitted by plain SGD on all examples.

    The model is saved to ``model_path`` when one is given.
    """
    weights = sgd_weights(*gram_statistics(training_examples(features)))
    if model_path:
        linear_model(weights).write().save(model_path)
    return features.sparkSession.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights)], "feature int, weight double")


# ---------------------------------------------------------------- what the neighbourhood adds


def feature_gain(features: DataFrame) -> DataFrame:
    """Error of the linear model with and without its neighbourhood features.

    One row per entry of ``FEATURE_SETS``: least squares without intercept over
    those features, fitted on the train part and measured on both. An empty part
    has no error. All fits share one pass over the examples, all errors another.
    """
    parts = hash_split(training_examples(features), "id", TRAIN_FRACTION, SPLIT_SEED).persist()
    try:
        gram, xty, _ = gram_statistics(parts.where(F.col("part") == "train"))
        errors = []
        for name, kept in FEATURE_SETS.items():
            weights = np.linalg.lstsq(gram[np.ix_(kept, kept)], xty[list(kept)], rcond=None)[0]
            prediction = sum(F.col(f"f{i}") * float(w) for i, w in zip(kept, weights))
            error = F.pow(F.col("label") - prediction, 2)
            errors += [F.avg(F.when(F.col("part") == part, error)).alias(f"{name}_{part}")
                       for part in ("train", "test")]
        sizes = [F.count_if(F.col("part") == part).alias(part) for part in ("train", "test")]
        found = parts.agg(*sizes, *errors).first()
    finally:
        parts.unpersist()
    return features.sparkSession.createDataFrame(
        [(name, found["train"], found["test"], found[f"{name}_train"], found[f"{name}_test"])
         for name in FEATURE_SETS],
        "feature_set string, train_rows bigint, test_rows bigint, train_mse double, test_mse double")


# ---------------------------------------------------------------- choosing a model


def candidate_regressors() -> dict[str, Estimator]:
    """The algorithms and sizes that :func:`select_model` compares."""
    return {
        "linear": regressor("linear"),
        "tree_3": regressor("tree").setMaxDepth(3),
        "tree_5": regressor("tree"),
        "forest_30": regressor("forest"),
        "forest_60": regressor("forest").setNumTrees(60),
        "boosted_10": regressor("boosted"),
        "boosted_20": regressor("boosted").setMaxIter(20),
    }


def select_model(features: DataFrame, model_path: str, folds: int = 3,
                 parallelism: int = 4, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Cross-validate all candidates, refit the best on the train part and save it.

    One row per candidate: (candidate, cv_mse, chosen, test_mse). Only the chosen
    one is measured on the test part. ``parallelism`` models are fitted at a time.
    If a fold would have all training rows or none, no candidate can be compared:
    cv_mse is NULL and the first one is chosen.
    """
    candidates = candidate_regressors()
    pipeline = Pipeline(stages=[])
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[{pipeline.stages: price_stages(r)} for r in candidates.values()],
        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="mse"),
        numFolds=folds, foldCol="fold", parallelism=parallelism)
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "id"), F.lit(folds)).cast("int")
    parts = _cached_parts(features, partitions)
    try:
        train = parts.where(F.col("part") == "train").withColumn("fold", fold)
        if train.select("fold").distinct().count() == folds:
            found = validator.fit(train)
            model, errors = found.bestModel, [float(error) for error in found.avgMetrics]
            best = int(np.argmin(errors))
        else:
            best, errors = 0, [None] * len(candidates)
            model = fitted(next(iter(candidates.values())), train)
        model.write().save(model_path)
        test_mse = part_metrics(model, parts).where(F.col("split") == "test").first()["mse"]
    finally:
        parts.unpersist()
    return features.sparkSession.createDataFrame(
        [(name, error, i == best, test_mse if i == best else None)
         for i, (name, error) in enumerate(zip(candidates, errors))],
        "candidate string, cv_mse double, chosen boolean, test_mse double")
