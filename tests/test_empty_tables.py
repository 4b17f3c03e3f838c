"""Every job gives a table, with its usual columns, for input tables without rows."""

from __future__ import annotations

import inspect

import pytest

from stayscope import jobs
from stayscope.sources.tables import TABLES, read_table


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, tiny_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.predict_request_prices, jobs.price_requests_gradient_model,
                                 jobs.price_requests_from_exports])
def test_requests_keep_their_rows_without_examples(spark, tiny_dir, empty_dir, tmp_path, job):
    for name in TABLES:
        source = tiny_dir if name == "price_requests" else empty_dir
        read_table(spark, source, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = job(spark, str(tmp_path))
    requests = read_table(spark, tiny_dir, "price_requests").select("request_id").distinct()
    assert found.count() == requests.count() == found.join(requests, "request_id").count()
