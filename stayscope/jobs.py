"""Table-level jobs: each reads the input tables from a data folder and
returns the result as a DataFrame, without collecting it.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per input table (``listings.parquet``, ``businesses.parquet``,
...). The work itself lives in :mod:`stayscope.plans`; these functions only
wire tables to plans with the library's default parameters.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.geo import NEIGHBOURHOOD_KM
from stayscope.operators import sampling
from stayscope.operators.nearest import nearest
from stayscope.operators.radius import bounding_box
from stayscope.plans import (
    cleaning,
    duplicates,
    exports,
    features,
    hotspots,
    local_model,
    maps,
    profile,
    recent,
    replay,
    scoring,
    search,
    training,
)
from stayscope.session import scratch_path
from stayscope.sources import files
from stayscope.sources.tables import read_table


# ---------------------------------------------------------------- cleaned inputs


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing scrapes: usable price and coordinates, money parsed, one row per (id, scrape date)."""
    return cleaning.clean_listings(read_table(spark, data_dir, "listings"))


def current_listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings: each id's newest usable scrape."""
    listings = read_table(spark, data_dir, "listings")
    return cleaning.current_listings(cleaning.clean_listings(listings, one_per_scrape=False))


def cleaned_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city food businesses with coordinates and stars, one row per business."""
    return cleaning.clean_businesses(read_table(spark, data_dir, "businesses"))


def cleaned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports with all nine used fields, one row per objectid."""
    return cleaning.clean_incidents(read_table(spark, data_dir, "incidents"))


def cleaned_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings parsed from raw export lines."""
    return cleaning.clean_listing_lines(read_table(spark, data_dir, "listing_lines"))


def listing_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each raw export line is kept or rejected (quarantine report)."""
    # the raw line table holds each (file_name, line_no) once, so no de-duplication shuffle
    return cleaning.listing_line_status(read_table(spark, data_dir, "listing_lines"),
                                        one_per_line=False)


def listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scrape's price text, parsed amount and price status."""
    return cleaning.listing_prices(read_table(spark, data_dir, "listings"))


def business_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's label set, food labels and food flag."""
    return cleaning.business_category_sets(read_table(spark, data_dir, "businesses"))


def incident_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports dropped by cleaning and the first missing field."""
    return cleaning.incident_rejects(read_table(spark, data_dir, "incidents"))


def price_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each price request can be fully scored, and why not."""
    return cleaning.price_request_checks(read_table(spark, data_dir, "price_requests"))


# ---------------------------------------------------------------- feature tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (current_listing_table(spark, data_dir), cleaned_businesses(spark, data_dir),
            cleaned_incidents(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table: listings with businesses and incidents within 2 km."""
    return features.feature_table(*_inputs(spark, data_dir), how="inner")


def feature_table_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table keeping every current listing (zero counts where none)."""
    return features.feature_table(*_inputs(spark, data_dir), how="left")


def listing_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current listing paired with every food business within 2 km."""
    return features.listing_business_pairs(current_listing_table(spark, data_dir),
                                           cleaned_businesses(spark, data_dir))


def listing_incident_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current listing paired with every incident within 2 km."""
    return features.listing_incident_pairs(current_listing_table(spark, data_dir),
                                           cleaned_incidents(spark, data_dir))


def business_stats_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: food businesses within 2 km and their mean stars."""
    return features.business_stats(current_listing_table(spark, data_dir),
                                   cleaned_businesses(spark, data_dir))


def open_business_stats_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: open food businesses within 2 km and their mean stars."""
    stats = features.business_stats(current_listing_table(spark, data_dir),
                                    cleaned_businesses(spark, data_dir), open_only=True)
    return stats.withColumnsRenamed({"num_businesses": "num_open_businesses",
                                     "avg_business_rating": "avg_open_business_rating"})


def incident_counts_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: incidents within 2 km."""
    return features.incident_counts(current_listing_table(spark, data_dir),
                                    cleaned_incidents(spark, data_dir))


def incident_mix_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and crime category: incidents within 2 km."""
    return features.incident_counts_by(current_listing_table(spark, data_dir),
                                       cleaned_incidents(spark, data_dir), "mci")


def incident_counts_by_year_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and occurrence year: incidents within 2 km."""
    return features.incident_counts_by(current_listing_table(spark, data_dir),
                                       cleaned_incidents(spark, data_dir), "occurrenceyear")


def incident_trend_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and occurrence year: incidents within 2 km and the change on the year before."""
    return features.incident_trend(incident_counts_by_year_per_listing(spark, data_dir))


def listings_without_food_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with no food business within 2 km."""
    return features.listings_without_businesses(current_listing_table(spark, data_dir),
                                                cleaned_businesses(spark, data_dir))


def nearest_food_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest open food businesses of every current listing, however far away."""
    open_now = cleaned_businesses(spark, data_dir).where("is_open = 1").select(
        "business_id", "name", "stars", "latitude", "longitude")
    return nearest(current_listing_table(spark, data_dir), open_now, 5, "id", "business_id", scratch_path(spark, "nearest-food"))


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where incidents concentrate, and the current listings in each."""
    return hotspots.incident_hotspots(cleaned_incidents(spark, data_dir), current_listing_table(spark, data_dir),
                                      scratch_path(spark, "incident-hotspots"))


def neighbour_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: count and mean price of other listings within 2 km."""
    return features.neighbour_prices(current_listing_table(spark, data_dir))


def feature_table_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table over 10% Bernoulli samples (seed 0) of listings and businesses.

    Incidents are not sampled and counts are not scaled back up, so counts
    of businesses are about a tenth of the full table's.
    """
    listings, businesses, incidents = _inputs(spark, data_dir)
    return features.feature_table(
        sampling.bernoulli_sample(listings, 0.1, 0, "id"),
        sampling.bernoulli_sample(businesses, 0.1, 0, "business_id"),
        incidents, how="inner")


def feature_table_hash_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table over 10% key-hash samples (seed 0) of listings and businesses."""
    listings, businesses, incidents = _inputs(spark, data_dir)
    return features.feature_table(
        sampling.hash_sample(listings, "id", 0.1, seed=0),
        sampling.hash_sample(businesses, "business_id", 0.1, seed=0),
        incidents, how="inner")


# ---------------------------------------------------------------- search


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings inside the example ranges: incidents 2000-2600, rating 4-5, reviews 90-100."""
    return search.search_listings(feature_table(spark, data_dir))


def batch_search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved search of the search_requests table against the feature table."""
    return search.batch_search(feature_table(spark, data_dir),
                               read_table(spark, data_dir, "search_requests"))


# ---------------------------------------------------------------- models


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows as labelled examples with scaled features."""
    return training.training_examples(feature_table(spark, data_dir))


def duplicate_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings whose flat is listed under several ids, each flat in one part of the split."""
    hosts = read_table(spark, data_dir, "listings").groupBy("id").agg(F.max_by("host_id", "last_scraped").alias("host_id"))
    return duplicates.duplicate_flats(current_listing_table(spark, data_dir), hosts, scratch_path(spark, "duplicate-flats"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 train/test part of every training example."""
    return training.split_parts(feature_table(spark, data_dir)).select("id", "part")


def _train(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    model_path = scratch_path(spark, f"{algorithm}-price-model")
    _, metrics = training.fit_and_evaluate(feature_table(spark, data_dir), algorithm, model_path)
    return metrics


def train_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the regression tree (train and test error)."""
    return _train(spark, data_dir, "tree")


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate least squares without intercept."""
    return _train(spark, data_dir, "linear")


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the 30-tree random forest."""
    return _train(spark, data_dir, "forest")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate gradient-boosted trees."""
    return _train(spark, data_dir, "boosted")


def train_linear_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the linear model fitted by plain gradient descent, saved as a model."""
    return training.fit_linear_sgd(feature_table(spark, data_dir),
                                   scratch_path(spark, "gradient-price-model"))


def compare_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of all four regressors and the mean baseline."""
    return training.compare_models(feature_table(spark, data_dir))


def neighbourhood_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the linear model with and without nearby incidents and businesses."""
    return training.feature_gain(feature_table(spark, data_dir))


def select_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of seven candidate models; the best is saved."""
    return training.select_model(feature_table(spark, data_dir),
                                 scratch_path(spark, "selected-price-model"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: maximum, distinct values and rows."""
    return profile.feature_profile(feature_table(spark, data_dir))


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: maximum, approximate distinct values and rows."""
    return profile.feature_profile(feature_table(spark, data_dir), approximate=True)


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% Bernoulli sample (seed 0) of current listings."""
    return sampling.bernoulli_sample(current_listing_table(spark, data_dir), 0.1, 0, "id")


def sample_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% Bernoulli sample (seed 0) of food businesses."""
    return sampling.bernoulli_sample(cleaned_businesses(spark, data_dir), 0.1, 0, "business_id")


# ---------------------------------------------------------------- pricing requests


def request_neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model inputs of every price request."""
    return scoring.request_features(read_table(spark, data_dir, "price_requests"),
                                    *_inputs(spark, data_dir))


def predict_request_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every request from the linear model, trained, saved and loaded again."""
    learned, asked = _learned_and_asked(spark, data_dir)
    model_path = scratch_path(spark, "linear-price-model")
    training.fit_model(learned, "linear", model_path)
    return scoring.predict_prices(PipelineModel.load(model_path), asked)


def _learned_and_asked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature table and the model inputs of every price request."""
    return scoring.learning_and_request_features(read_table(spark, data_dir, "price_requests"), *_inputs(spark, data_dir),
                                                 scratch_path(spark, "surroundings"))


def price_requests_gradient_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every request from the gradient-descent model, saved and loaded again."""
    learned, asked = _learned_and_asked(spark, data_dir)
    model_path = scratch_path(spark, "gradient-price-model")
    training.fit_linear_sgd(learned, model_path)
    return scoring.predict_prices(PipelineModel.load(model_path), asked)


def price_requests_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every request, from raw listing lines by way of all saved steps."""
    names = ("listing_lines", "businesses", "incidents", "price_requests")
    return exports.price_from_exports(*(read_table(spark, data_dir, name) for name in names),
                                      scratch_path(spark, "prices-from-exports"))


def price_requests_local_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every request from a model of its surroundings, beside the city-wide model's."""
    features_kept = files.kept_table(feature_table(spark, data_dir), scratch_path(spark, "local-model-features"))
    return local_model.price_locally(read_table(spark, data_dir, "price_requests"),
                                     request_neighbourhood_features(spark, data_dir), features_kept)


def backtest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape: the price error on its new listings of a model of what was known before."""
    return replay.backtest(cleaned_listings(spark, data_dir), cleaned_businesses(spark, data_dir), _dated_incidents(spark, data_dir))


def _dated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_incidents(read_table(spark, data_dir, "incidents"), also=("reporteddate",))


def saved_search_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every saved search's new matches, told once; added to the alert table in ``folder``."""
    folder = folder or scratch_path(spark, "search-alerts")
    return replay.add_alerts(read_table(spark, data_dir, "search_requests"), cleaned_listings(spark, data_dir),
                             cleaned_businesses(spark, data_dir), _dated_incidents(spark, data_dir), f"{folder}/alerts")


def recent_incidents_per_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and scrape: incidents within 2 km reported in the 90 days before."""
    return recent.recent_incidents(cleaned_listings(spark, data_dir), _dated_incidents(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: the range in training and the requests outside it."""
    return profile.feature_drift(feature_table(spark, data_dir),
                                 request_neighbourhood_features(spark, data_dir))


def request_neighbour_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings within 2 km of each price request."""
    return scoring.request_neighbour_listings(read_table(spark, data_dir, "price_requests"),
                                              current_listing_table(spark, data_dir))


def _businesses_downtown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned businesses around the downtown point. Copies of a business are equal,
    so the box can stand before cleaning, where it reaches the scan."""
    box = bounding_box(*scoring.DOWNTOWN, NEIGHBOURHOOD_KM)
    return cleaning.clean_businesses(read_table(spark, data_dir, "businesses").where(box))


def _incidents_downtown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents around the downtown point, as :func:`_businesses_downtown`."""
    box = bounding_box(*scoring.DOWNTOWN, NEIGHBOURHOOD_KM, lat_col="lat", lon_col="long")
    return cleaning.clean_incidents(read_table(spark, data_dir, "incidents").where(box))


def businesses_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food businesses within 2 km of the downtown point."""
    return scoring.businesses_near(_businesses_downtown(spark, data_dir))


def incidents_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents within 2 km of the downtown point."""
    return scoring.incidents_near(_incidents_downtown(spark, data_dir))


def point_neighbourhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood features around the downtown point, as one row."""
    return scoring.point_summary(current_listing_table(spark, data_dir),
                                 _businesses_downtown(spark, data_dir),
                                 _incidents_downtown(spark, data_dir))


# ---------------------------------------------------------------- text round trips


def feature_table_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as headerless text and read back with the line checks."""
    path = scratch_path(spark, "feature-text")
    files.write_feature_text(feature_table(spark, data_dir), path)
    return files.read_feature_text(spark, path)


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request features computed from the three cleaned tables reloaded from TSV snapshots."""
    folder = scratch_path(spark, "snapshots")
    files.write_snapshots(*_inputs(spark, data_dir), folder)
    listings, businesses, incidents = files.read_snapshots(spark, folder)
    return scoring.request_features(read_table(spark, data_dir, "price_requests"),
                                    listings, businesses, incidents)


# ---------------------------------------------------------------- maps and estimates


def neighbourhood_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing prices, businesses and incidents per 0.01-degree cell, for a city map."""
    return maps.price_grid(*_inputs(spark, data_dir))


def listing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current listing's price beside the saved linear model's estimate."""
    listings, businesses, incidents = _inputs(spark, data_dir)
    learned, asked = scoring.learning_and_request_features(None, listings, businesses, incidents, scratch_path(spark, "surroundings"))
    model_path = scratch_path(spark, "linear-price-model")
    training.fit_model(learned, "linear", model_path)
    return scoring.estimates_beside_prices(PipelineModel.load(model_path), listings, asked)
