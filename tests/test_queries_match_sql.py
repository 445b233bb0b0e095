"""Tests that each named query matches its reference SQL on sample, edge-case and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, data_folder, collect_rows
from trendspark.plans.catalog import QUERIES

# These queries return approximate or random results and are tested separately.
WITHOUT_SQL = {
    "approx_reporting_facilities",
    "approx_rt_quantiles",
    "cluster_rt_trajectories",
    "detect_anomalous_series",
    "learn_count_revisions",
    "learn_review_exclusions",
    "thin_draws",
}


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    if name in WITHOUT_SQL:
        collect_rows(result_df)
    else:
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        assert_matches_sql(result_df, getattr(sql_module, name.upper()), data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, odd_data, empty_data):
    """Run the selected cases concurrently and yield their futures, since one small query leaves most cores idle."""
    data_dirs = {"sample": data_folder("sf0.01"), "odd": odd_data, "empty": empty_data}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data): pool.submit(check, spark, name, data_dirs[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, data):
    checks[name, data].result()
