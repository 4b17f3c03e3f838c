"""Physical plans of the main jobs: no nested-loop or Cartesian joins, no Python UDFs,
filters and column pruning pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from stayscope import jobs

FORBIDDEN = ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.feature_table, jobs.feature_table_left,
                                 jobs.request_neighbourhood_features,
                                 jobs.listing_incident_pairs, jobs.batch_search_listings,
                                 jobs.neighbour_price_means, jobs.cleaned_listing_lines])
@pytest.mark.parametrize("broadcast_bytes", ["10000000", "-1"])
def test_no_nested_loops_or_python(spark, small_dir, job, broadcast_bytes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in the plan of {job.__name__}"


@pytest.mark.parametrize("job, column", [(jobs.businesses_near_point, "latitude"),
                                         (jobs.incidents_near_point, "lat")])
def test_point_filters_reach_the_scan(spark, small_dir, job, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert f"GreaterThanOrEqual({column}," in pushed and f"LessThanOrEqual({column}," in pushed


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.feature_table(spark, small_dir))
    assert "PushedFilters: [IsNotNull(city), IsNotNull(state), EqualTo(city,Toronto)" in plan
    # the 36-column listing table is read for the ten columns the features need
    listing_scan = next(line for line in plan.splitlines()
                        if "ReadSchema" in line and "last_scraped" in line)
    assert "listing_url" not in listing_scan and "amenities" not in listing_scan
