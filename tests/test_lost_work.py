"""Tests that results are unchanged when tasks are killed and shuffle output is lost during a job."""

from functools import partial

from tests.faults import assert_fault_tolerant
from tests.support import data_folder
from trendspark.plans.catalog import QUERIES


def test_publishing_range_ranking_and_iterative_jobs_are_fault_tolerant(spark):
    names = [
        "build_release",
        "backfill_releases",
        "probability_above_national",
        "nowcast_crps",
        "growing_clusters",
    ]
    names += ["infer_metadata_table"]
    assert_fault_tolerant(
        spark, [partial(QUERIES[name], spark, data_folder("sf0.01")) for name in names]
    )
