"""Every job whose result SQL can state, compared with its reference SQL in DuckDB.

The radius jobs use a grid join in Spark; their reference SQL compares every
pair by brute force, so the two share no join logic. The checks run on the
smallest sample, on the 0.01 sample and on the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from stayscope import jobs
from stayscope.plans import (
    features_sql,
    scoring_sql,
)
from tests.frames import assert_same_rows, duck_connection

SAMPLES = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {name: duck_connection(os.path.join(data_root, name)) for name in SAMPLES}
    yield cons
    for con in cons.values():
        con.close()


SHUFFLED = [
    (jobs.feature_table, features_sql.FEATURE_TABLE_SQL),
    (jobs.listing_incident_pairs, features_sql.LISTING_INCIDENT_PAIRS_SQL),
    (jobs.request_neighbourhood_features, scoring_sql.REQUEST_FEATURES_SQL),
    (jobs.neighbour_price_means, features_sql.NEIGHBOUR_PRICE_MEANS_SQL),
]


@pytest.mark.parametrize("job, sql", SHUFFLED, ids=[job.__name__ for job, _ in SHUFFLED])
def test_shuffled_radius_join_matches_reference_sql(spark, data_root, connections, job, sql):
    """The same jobs with broadcasting off: both sides shuffled by grid cell."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = job(spark, os.path.join(data_root, "sf0.01"))
        assert_same_rows(result, connections["sf0.01"], sql, tol=1e-9)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
