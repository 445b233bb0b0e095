"""Tests for the physical plan properties that matter most at scale."""

import re

import pytest

from tests.support import data_folder
from trendspark.checkpoints import materialize
from trendspark.operators import ordering, posterior
from trendspark.operators.runs import filter_by_runs, get_latest_weekly_runs
from trendspark.plans import draws, maps, quality, review, runs, trends, visits
from trendspark.settings import MAX_BROADCAST_ROWS


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        query(spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run(monkeypatch, capsys):
    """Run a query and return the final physical plans of its checkpointed ranked sums and its result."""
    plans = []

    def capture_plan(df):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        return materialize(df)

    def get_final_plans(query, *args) -> list[str]:
        capture_plan(query(*args))
        return plans

    monkeypatch.setattr(ordering, "materialize", capture_plan)
    return get_final_plans


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\s*$", plan, re.MULTILINE))


def test_trends_use_one_pruned_scan_and_one_shuffle_of_partial_counts(plan_of):
    plan = plan_of(trends.growth_categories)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)
    assert "EqualTo(_variable,Rt)" in plan and "partial_count" in plan
    assert (
        "struct<geo_value:string,disease:string,_variable:string,reference_date:date,value:double>"
        in plan
    )


def test_superseded_runs_are_dropped_before_shuffle(plan_of):
    plan = plan_of(runs.select_latest_runs)
    assert count("WindowGroupLimit", plan) == 2 and "notes" not in plan


def test_pivot_and_change_feed_use_one_shuffle_each(plan_of):
    for query in (review.pivot_summaries, visits.snapshot_change_feed):
        plan = plan_of(query)
        assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)


def test_snapshot_filters_are_pushed_down(plan_of):
    plan = plan_of(review.review_observations)
    for predicate in [
        "EqualTo(report_date,2025-01-22)",
        "EqualTo(metric,count_ed_visits)",
        "In(disease, [",
    ]:
        assert predicate in plan
    assert "GreaterThanOrEqual(reference_date,2024-12-04)" in plan


def test_single_week_query_pushes_down_job_id_filter(plan_of):
    assert plan_of(maps.trend_map_table).count("In(job_id, [") == 2


def test_trajectories_are_aggregated_to_day_bitmasks_before_shuffle(plan_of):
    assert "partial_bit_or" in plan_of(draws.sustained_growth_probability)


@pytest.mark.parametrize(
    "query", [draws.probability_above_national, quality.nowcast_crps]
)
def test_pairwise_statistics_shuffle_draws_once(spark, plans_run, query):
    rank_plan, result_plan = plans_run(query, spark, data_folder("sf0.001"))
    assert re.findall(r"- Exchange (\w+)", rank_plan) == [
        "hashpartitioning",
        "rangepartitioning",
    ]
    assert (
        rank_plan.index("hashpartitioning")
        < rank_plan.index("partial_sum")
        < rank_plan.index("rangepartitioning")
    )
    assert "FileScan" not in result_plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda selected_runs, samples: filter_by_runs(samples, selected_runs),
        posterior.approx_rt_quantiles,
        posterior.probability_above_national,
    ],
    ids=["merge", "pooled quantiles", "above national"],
)
def test_skewed_partition_is_split_when_runs_exceed_broadcast_limit(
    spark, configure, plans_run, operator
):
    configure(
        {
            MAX_BROADCAST_ROWS.key: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    metadata = spark.range(100).selectExpr(
        "'job' AS job_id",
        "string(id) AS task_id",
        "if(id = 1, 'US', string(id)) AS geo_value",
        "'Influenza' AS disease",
        "DATE '2025-01-29' AS production_date",
        "'2025-01-29T10:00:00Z' AS run_at",
    )
    samples = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "'job' AS job_id",
        "string(if(id % 3 = 0, id % 100, 0)) AS task_id",
        "'Rt' AS _variable",
        "DATE '2025-01-28' AS reference_date",
        "id AS _draw",
        "sin(id) AS value",
    )
    assert "SortMergeJoin(skew=true)" in "".join(
        plans_run(operator, get_latest_weekly_runs(metadata), samples)
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "join"), [(5, "BroadcastHashJoin"), (4, "ShuffledHashJoin")]
)
def test_thinning_joins_one_row_per_task_without_sorting_draws(
    spark, configure, capsys, broadcast_rows, join
):
    configure(
        {
            MAX_BROADCAST_ROWS.key: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    samples = spark.range(1000).selectExpr(
        "'job' AS job_id", "string(id % 5) AS task_id", "id div 10 AS _draw"
    )
    thinned_df = posterior.filter_to_sampled_draws(
        samples, materialize(posterior.sample_draws(samples))
    )
    thinned_df.explain()
    plan = capsys.readouterr().out
    assert join in plan and "Sort" not in plan
    assert thinned_df.schema == samples.schema and thinned_df.count() == 5 * 10 * 2
