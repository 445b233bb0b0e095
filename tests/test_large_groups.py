"""Tests that skew-handling code paths give the same results, using lowered size limits to trigger them."""

import importlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from trendspark.operators import ordering, posterior, quantiles
from trendspark.operators.joins import broadcast_if_small
from trendspark.operators.quantiles import exact_quantiles
from trendspark.plans.catalog import QUERIES
from trendspark.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS


@pytest.fixture
def groups() -> dict[str | None, list[float]]:
    """Return skewed groups where one hot key holds most rows and a third of its values are identical."""
    rng = random.Random(0)
    hot = [1.0] * 300 + [rng.gauss(1, 0.2) for _ in range(600)]
    return {
        "hot": hot,
        None: hot[250:400],
        "copies": [2.5] * 80,
        "small": [3.0, -1.0, 3.0, 0.0],
        "single": [7.0],
    }


@pytest.fixture
def values(table, groups, lower_limit):
    lower_limit(MAX_GROUP_ROWS, 50)
    return table(
        "key string, value double",
        *[(key, value) for key, group in groups.items() for value in group],
    )


def test_apply_by_group_size_processes_each_row_exactly_once(values, groups):
    result_df = ordering.apply_by_group_size(
        values, ["key"], lambda df, spread: df.selectExpr("key", f"{spread} AS spread")
    )
    expected = [(key, len(group) > 50, len(group)) for key, group in groups.items()]
    assert_same_rows(result_df.groupBy("key", "spread").count(), expected)


def test_quantiles_are_exact(values, groups):
    probabilities = {
        "least": 0.0,
        "low": 0.025,
        "median": 0.5,
        "high": 0.975,
        "greatest": 1.0,
    }
    levels = list(probabilities.values())
    expected = [
        (key, len(group), *np.quantile(group, levels).tolist())
        for key, group in groups.items()
    ]
    assert_same_rows(exact_quantiles(values, ["key"], "value", probabilities), expected)


def test_quantiles_are_exact_for_group_much_larger_than_sketch(spark):
    # A third of the values are equal, and the rest are partially sorted.
    value_expr = (
        "CASE id % 3 WHEN 0 THEN 0.25D WHEN 1 THEN id / 1e6 ELSE sin(id) END AS value"
    )
    df = spark.range(0, 1_000_001, numPartitions=13).selectExpr(
        "'hot' AS key", value_expr
    )
    probabilities = {"low": 0.025, "tied": 0.5, "upper": 0.75, "high": 0.999999}
    expected = np.quantile(df.toArrow()["value"], list(probabilities.values()))
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        [("hot", 1_000_001, *expected.tolist())],
    )


def test_large_input_split_is_repartitioned_before_collect_list(
    spark, configure, capsys
):
    configure({MAX_GROUP_ROWS.key: 200})
    df = spark.range(8000, numPartitions=1).selectExpr(
        "id div 4 AS key", "double(id) AS value"
    )
    medians = exact_quantiles(df, ["key"], "value", {"median": 0.5})
    medians.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index(
        "partial_collect_list"
    ) < plan.index("Exchange")
    partitions, offsets = zip(
        *collect_rows(
            medians.select(F.spark_partition_id(), F.col("median") - 4 * F.col("key"))
        )
    )
    assert offsets == (1.5,) * 2000 and 4 * np.bincount(partitions).max() <= 2 * 200


def test_quantiles_shuffle_one_row_per_key_per_batch(spark, configure, monkeypatch):
    def record_shuffle_rows(df, *args):
        shuffle_row_counts.append(df.count())
        return ordering.in_bounded_tasks(df, *args)

    shuffle_row_counts = []
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    monkeypatch.setattr(quantiles, "in_bounded_tasks", record_shuffle_rows)
    input_df = spark.range(8000, numPartitions=1).selectExpr(
        "id % 10 AS key", "double(id) AS value"
    )
    medians = exact_quantiles(input_df, ["key"], "value", {"median": 0.5})
    assert_same_rows(medians, [(key, 800, 3995.0 + key) for key in range(10)])
    assert shuffle_row_counts == [8 * 10]


@pytest.mark.parametrize("batch_rows", [1, 4, 1000])
def test_quantiles_are_independent_of_batch_boundaries(table, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    keys = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), (None, None)]
    rows = [(*key, value) for value in (4.0, 1.0, None, 1.0, 2.0) for key in keys] + [
        ("no", "value", None)
    ]
    df = table("one string, other string, value double", *rows).coalesce(1)
    medians = exact_quantiles(df, ["one", "other"], "value", {"median": 0.5})
    assert_same_rows(
        medians, [*[(*key, 4, 1.5) for key in keys], ("no", "value", 0, None)]
    )


def test_summaries_keep_null_keys_and_duplicates_and_skip_invalid_draws(table):
    draws = {
        "repeated": [1.0, 1.0, 4.0, None, math.nan],
        None: [2.0],
        "unusable": [None, math.inf],
    }
    rows = [
        ("job", task_id, None, None, value)
        for task_id, values in draws.items()
        for value in values
    ]
    samples = table(
        "job_id string, task_id string, _variable string, reference_date date, value double",
        *rows,
    )
    summaries = posterior.summarize_draws(samples, [50]).select(
        "task_id", "n_values", "value", "_lower", "_upper"
    )
    assert_same_rows(
        summaries, [("repeated", 3, 1.0, 1.0, 2.5), (None, 1, 2.0, 2.0, 2.0)]
    )
    assert posterior.summarize_draws(samples.limit(0)).isEmpty()


def test_ties_share_a_rank(values, groups):
    expected = [
        (key, value, 1 + sum(other > value for other in group))
        for key, group in groups.items()
        for value in group
    ]
    assert_same_rows(
        ordering.rank_descending(values, ["key"], "value", "rank"), expected
    )


@pytest.mark.parametrize("n_rows", [3, 6, 23])
def test_global_ntile_assigns_remainder_to_first_buckets(spark, lower_limit, n_rows):
    lower_limit(MAX_GROUP_ROWS, 10)
    expected = [
        (row, bucket)
        for bucket, rows in enumerate(np.array_split(range(n_rows), 4))
        for row in rows.tolist()
    ]
    assert_same_rows(
        ordering.global_ntile(spark.range(n_rows), "id", 4, "group"), expected
    )


@pytest.mark.usefixtures("lower_limit")
@pytest.mark.parametrize("spread", [False, True])
def test_ranks_against_baseline_without_pairwise_join(table, spread):
    baseline = [1.0, 2.0, 2.0, 4.0]
    comparison_values = [0.0, 2.0, 3.0, 4.0, 5.0]
    rows = [("k", "US", value, True) for value in baseline]
    rows += [
        ("k", owner, value, False) for owner in "AZ" for value in comparison_values
    ]
    df = table("key string, owner string, value double, is_baseline bool", *rows)
    ranks = collect_rows(
        ordering.rank_against_baseline(df, ["key"], ["owner"], spread),
        "value",
        "n_below",
        "n_up_to",
    )
    assert_same_rows(
        ranks, [(0.0, 0, 0), (2.0, 1, 3), (3.0, 3, 3), (4.0, 3, 4), (5.0, 4, 4)] * 2
    )


def test_broadcast_if_small_respects_row_limit(spark, lower_limit):
    lower_limit(MAX_BROADCAST_ROWS, 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


@pytest.mark.parametrize(
    ("name", "group_rows"),
    [
        ("summarize_draws", 8),
        ("nowcast_crps", 8),
        ("regional_nowcast_from_draws", 2),
        ("probability_above_national", 40),
        ("rerun_posterior_shift", 12),
        ("line_interval_ranking", 3),
        ("review_priority_ranking", 3),
        ("coverage_adjusted_counts", 120),
    ],
)
def test_query_results_are_unchanged_when_groups_span_partitions(
    spark, odd_data, lower_limit, name, group_rows
):
    lower_limit(MAX_GROUP_ROWS, group_rows)
    lower_limit(MAX_BROADCAST_ROWS, 5)
    reference_sql = getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )
    assert_matches_sql(QUERIES[name](spark, odd_data), reference_sql, odd_data)


def test_rerun_comparison_keeps_partition_size_bounded(spark, configure):
    configure({MAX_GROUP_ROWS.key: 200})
    metadata = spark.range(2).selectExpr(
        "string(id) AS job_id",
        "'task' AS task_id",
        "'AA' AS geo_value",
        "'RSV' AS disease",
        "DATE '2025-01-29' AS production_date",
        "'2025-01-29T10:00:00Z' AS run_at",
    )
    samples = spark.range(8000).selectExpr(
        "string(id % 2) AS job_id",
        "'task' AS task_id",
        "date_add(DATE '2025-01-01', int(id div 4)) AS reference_date",
        "double(id) AS value",
    )
    draws = samples.join(posterior._get_rerun_tasks(metadata), ["job_id", "task_id"])
    distances = posterior._distances_from_winner(draws, spread=False).withColumn(
        "task", F.spark_partition_id()
    )
    partitions, ks_distances = zip(*collect_rows(distances, "task", "ks_distance"))
    assert (
        ks_distances == (0.5,) * 2000 and 4 * np.bincount(partitions).max() <= 2 * 200
    )
