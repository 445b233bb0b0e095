"""Validate approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_folder,
    day,
    connect_duckdb,
    collect_rows,
)
from trendspark.operators import posterior, reporting
from trendspark.plans import draws, draws_sql, visits, visits_sql
from trendspark.sources.sinks import read_output
from trendspark.sources.tables import TableReader


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else data_folder(request.param)


def test_rt_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        tuple(key): values
        for *key, values in connect_duckdb(data_dir)
        .sql(draws_sql.POOLED_RT_DRAWS)
        .fetchall()
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(draws.approx_rt_quantiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (n_values, *quantiles) in estimated.items():
        assert n_values == len(exact[key]) and quantiles == sorted(quantiles)
        for probability, quantile in zip([0.025, 0.5, 0.975], quantiles):
            assert (
                bisect_left(exact[key], quantile)
                <= (probability + 0.005) * n_values + 1
            )
            assert (
                bisect_right(exact[key], quantile)
                >= (probability - 0.005) * n_values - 1
            )


def test_facility_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in connect_duckdb(data_dir)
        .sql(visits_sql.EXACT_REPORTING_FACILITIES)
        .fetchall()
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(visits.approx_reporting_facilities(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_weekly_sketches_merge_without_double_counting_facilities(spark):
    week = F.col("id") % 3
    snapshot_df = spark.range(300_000).select(
        F.lit(day(29)).alias("report_date"),
        F.date_add(F.lit(day(3)), (7 * week).cast("int")).alias("reference_date"),
        (F.floor(F.col("id") / 3) + 50_000 * week).alias("facility_id"),
        F.lit("Influenza").alias("disease"),
        F.lit("count_ed_visits").alias("metric"),
        F.lit(1).alias("value"),
    )

    def estimate_first_two_weeks(df):
        sketches_df = reporting.facility_sketches(df).filter(
            F.col("week_ending") <= day(10)
        )
        return dict(
            collect_rows(
                reporting.estimate_facilities(sketches_df),
                "week_ending",
                "n_facilities",
            )
        )

    estimates = estimate_first_two_weeks(snapshot_df.coalesce(1))
    assert estimates == pytest.approx(
        {day(3): 100_000, day(10): 100_000, None: 150_000}, rel=0.03
    )
    assert estimate_first_two_weeks(snapshot_df.union(snapshot_df)) == estimates


def test_thinning_keeps_up_to_ten_complete_draws_per_task(spark, root, data_dir):
    result_rows = collect_rows(draws.thin_draws(spark, data_dir, root.uri))
    source_counts = defaultdict(dict)
    sampled_draws = defaultdict(list)
    counts = connect_duckdb(data_dir).sql(
        "SELECT job_id, task_id, _draw, count(*) FROM task_samples GROUP BY ALL ORDER BY ALL"
    )
    for job_id, task_id, draw, n_rows in counts.fetchall():
        source_counts[job_id, task_id][draw] = n_rows
    relative_ranks = []
    for job_id, task_id, slot, n_draws, draw, n_rows in sorted(result_rows):
        rows_per_draw = source_counts[job_id, task_id]
        sampled_draws[job_id, task_id].append(draw)
        assert (slot, n_draws, n_rows) == (
            len(sampled_draws[job_id, task_id]),
            len(rows_per_draw),
            rows_per_draw[draw],
        )
        relative_ranks.append((list(rows_per_draw).index(draw) + 0.5) / n_draws)

    assert all(draw_ids == sorted(set(draw_ids)) for draw_ids in sampled_draws.values())
    assert {task: len(draw_ids) for task, draw_ids in sampled_draws.items()} == {
        task: min(10, len(source_counts[task])) for task in source_counts
    }
    assert mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / len(relative_ranks) ** 0.5
    )
    assert (
        read_output(root / "thinned_samples.parquet").columns
        == TableReader(spark, data_dir).samples.columns
    )


def test_draw_sampling_depends_on_seed_and_task_but_not_row_order(table):
    rows = [("job", task_id, draw) for task_id in "ab" for draw in range(100)]
    df, reversed_df = (
        table("job_id string, task_id string, _draw bigint", *ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        posterior.sample_draws(df), posterior.sample_draws(reversed_df.repartition(3))
    )
    totals_dfs = [
        posterior.sample_draws(df, seed=seed).groupBy("task_id").agg(F.sum("_draw"))
        for seed in (1, 2)
    ]
    assert (
        len({total for totals_df in totals_dfs for _, total in collect_rows(totals_df)})
        == 4
    )
