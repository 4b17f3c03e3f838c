"""Model training: split laws, error laws, save/load and the plain-SGD linear fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans import  profile, training


@pytest.fixture(scope="module")
def features_01(spark, small_dir):
    return jobs.feature_table(spark, small_dir).persist()


def test_split_is_a_partition_of_examples(spark, features_01):
    parts = training.split_parts(features_01)
    examples = training.training_examples(features_01)
    n = examples.count()
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.8 * n) <= 4 * (0.16 * n) ** 0.5 + 2
    again = {r["id"]: r["part"] for r in training.split_parts(features_01).collect()}
    assert again == {r["id"]: r["part"] for r in parts.collect()}


@pytest.mark.parametrize("algorithm", ["linear", "tree", "forest", "boosted"])
def test_fit_save_and_reload(spark, features_01, algorithm, tmp_path):
    path = str(tmp_path / algorithm)
    model, metrics = training.fit_and_evaluate(features_01, algorithm, path)
    rows = {r["split"]: r for r in metrics.collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"]["rows"] + rows["test"]["rows"] == \
        training.training_examples(features_01).count()
    parts = training.split_parts(features_01)
    train = parts.where(F.col("part") == "train")
    variance = train.agg(F.var_pop("price")).first()[0]
    if algorithm in ("linear", "tree"):
        assert rows["train"]["mse"] <= variance + 1e-6
    reloaded = PipelineModel.load(path)
    a = model.transform(parts).select("id", "prediction").orderBy("id").collect()
    b = reloaded.transform(parts).select("id", "prediction").orderBy("id").collect()
    assert a == b


def test_linear_fit_is_least_squares(spark, features_01, tmp_path):
    model, metrics = training.fit_and_evaluate(features_01, "linear")
    parts = training.split_parts(features_01).where(F.col("part") == "train")
    rows = parts.select(*training.FEATURE_ORDER, "price").collect()
    x = np.array([[r[c] / d for c, d in zip(training.FEATURE_ORDER, training.FEATURE_DIVISORS)]
                  for r in rows])
    y = np.array([r["price"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(np.mean((y - x @ w) ** 2))
    train_mse = {r["split"]: r["mse"] for r in metrics.collect()}["train"]
    assert train_mse == pytest.approx(best, rel=1e-6)


def test_tree_models_beat_the_mean_on_enough_data(spark, data_root):
    table = jobs.feature_table(spark, f"{data_root}/sf0.1")
    result = {r["algorithm"]: r for r in training.compare_models(table).collect()}
    assert set(result) == {"mean", "linear", "tree", "forest", "boosted"}
    for name in ("tree", "forest", "boosted"):
        assert result[name]["test_mse"] < result["mean"]["test_mse"]


def test_sgd_matches_a_direct_loop(spark, features_01, tmp_path):
    examples = training.training_examples(features_01)
    gram, xty, n = training.gram_statistics(examples)
    w = training.sgd_weights(gram, xty, n)
    rows = examples.collect()
    x = np.array([[r[f"f{i}"] for i in range(8)] for r in rows])
    y = np.array([r["label"] for r in rows])
    v = np.zeros(8)
    for t in range(1, 100001):
        g = (x.T @ (x @ v - y)) / len(y)
        new = v - 6e-8 / np.sqrt(t) * g
        stop = t >= 2 and np.linalg.norm(new - v) < 1e-3 * max(np.linalg.norm(new), 1.0)
        v = new
        if stop:
            break
    assert np.allclose(w, v, rtol=1e-9, atol=1e-15)
    path = str(tmp_path / "sgd")
    weights = [r["weight"] for r in training.fit_linear_sgd(features_01, path).orderBy("feature").collect()]
    assert weights == pytest.approx(list(w), rel=1e-12)
    # the saved model takes raw features
    priced = PipelineModel.load(path).transform(training.complete_features(features_01, 1000.0))
    prices = {r["id"]: r["prediction"] for r in priced.collect()}
    assert prices == pytest.approx({r["id"]: float(np.dot(f, w)) for r, f in zip(rows, x)}, rel=1e-9)


def test_feature_gain_is_least_squares_per_set(spark, features_01):
    gain = {r["feature_set"]: r for r in training.feature_gain(features_01).collect()}
    assert set(gain) == set(training.FEATURE_SETS)
    rows = training.hash_split(training.training_examples(features_01), "id", 0.8, 11).collect()
    for name, kept in training.FEATURE_SETS.items():
        x, y = {}, {}
        for part in ("train", "test"):
            x[part] = np.array([[r[f"f{i}"] for i in kept] for r in rows if r["part"] == part])
            y[part] = np.array([r["label"] for r in rows if r["part"] == part])
            assert gain[name][f"{part}_rows"] == len(y[part])
        w = np.linalg.lstsq(x["train"], y["train"], rcond=None)[0]
        for part in ("train", "test"):
            expected = np.mean((y[part] - x[part] @ w) ** 2)
            assert gain[name][f"{part}_mse"] == pytest.approx(expected, rel=1e-6)
        assert gain[name]["train_mse"] >= gain["all"]["train_mse"] * (1 - 1e-9)


def test_feature_gain_and_profile_of_no_rows(spark, features_01):
    none = features_01.limit(0)
    for r in training.feature_gain(none).collect():
        assert (r["train_rows"], r["test_rows"], r["train_mse"], r["test_mse"]) == (0, 0, None, None)
    rows = profile.feature_profile(none).collect()
    assert {(r["feature"], r["rows"], r["max_value"]) for r in rows} == \
        {(name, 0, None) for name in profile.PROFILE_FEATURES}


def test_selected_model_reproduces_its_error(spark, features_01, tmp_path):
    path = str(tmp_path / "selected")
    rows = training.select_model(features_01, path).collect()
    assert [r["candidate"] for r in rows] == list(training.candidate_regressors())
    chosen, = (r for r in rows if r["chosen"])
    assert chosen["cv_mse"] == min(r["cv_mse"] for r in rows)
    assert [r["test_mse"] for r in rows if not r["chosen"]] == [None] * 6
    again = training.part_metrics(PipelineModel.load(path), training.split_parts(features_01))
    assert {r["split"]: r["mse"] for r in again.collect()}["test"] == pytest.approx(chosen["test_mse"])
