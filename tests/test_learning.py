"""Validate the ML models against held-out weeks, brute-force results and injected anomalies."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_folder,
    day,
    connect_duckdb,
    collect_rows,
)
from trendspark.learning.anomalies import SIGNALS, score_signals, series_signals
from trendspark.learning.count_revisions import predict_revised_counts
from trendspark.learning.exclusions import score_withholding
from trendspark.learning.recalibration import isotonic_fit
from trendspark.learning.trajectories import cluster_trajectories
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.operators.snapshots import filter_snapshot
from trendspark.plans import predictions, predictions_sql, quality_sql
from trendspark.sources.schemas import TASK_METADATA, TASK_SUMMARIES, VISIT_SNAPSHOTS
from trendspark.sources.tables import TableReader


def run_of(place: str) -> dict:
    dates = {"production_date": day(29), "report_date": day(29)}
    return {
        "job_id": "job",
        "task_id": place,
        "geo_value": place,
        "disease": "Influenza",
        **dates,
    }


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_predicted_counts_have_lower_next_week_error_than_reported_counts(spark, size):
    reference_rows = (
        connect_duckdb(data_folder(size))
        .sql(predictions_sql.FRESH_AND_REVISED_COUNTS)
        .fetchall()
    )
    predicted = {
        row[:4]: row[4]
        for row in collect_rows(
            predictions.learn_count_revisions(spark, data_folder(size))
        )
    }
    assert predicted.keys() == {row[:4] for row in reference_rows}
    eval_rows = [
        (row[3], predicted[row[:4]], row[4])
        for row in reference_rows
        if row[4] is not None
    ]
    absolute_error = sum(
        abs(prediction - revised) for _, prediction, revised in eval_rows
    )
    assert absolute_error < 0.7 * sum(
        abs(reported - revised) for reported, _, revised in eval_rows
    )


def test_predicted_counts_correct_for_duplicate_rows(spark):
    snapshots = TableReader(spark, data_folder("sf0.01")).snapshots
    is_recent = F.datediff("report_date", "reference_date") <= 7
    duplicates = snapshots.filter(
        is_recent & (F.pmod(F.hash("facility_id", "reference_date"), 5) == 0)
    )
    baseline_totals, inflated_totals = (
        predict_revised_counts(df, day(29))
        .agg(F.sum("visits"), F.sum("predicted_visits"))
        .first()
        for df in (snapshots, snapshots.union(duplicates))
    )
    assert inflated_totals[0] > 1.1 * baseline_totals[0]
    assert inflated_totals[1] == pytest.approx(baseline_totals[1], rel=0.05)


def test_future_snapshots_do_not_leak_into_predictions(spark, odd_data):
    snapshots = TableReader(spark, odd_data).snapshots
    predicted = collect_rows(predict_revised_counts(snapshots, day(29)))
    assert_same_rows(
        predict_revised_counts(
            snapshots.filter(F.col("report_date") <= day(29)), day(29)
        ),
        predicted,
    )
    reference_rows = (
        connect_duckdb(odd_data)
        .sql(predictions_sql.FRESH_AND_REVISED_COUNTS)
        .fetchall()
    )
    assert_same_rows(
        [row[:4] for row in predicted], [row[:4] for row in reference_rows]
    )
    assert all(0 <= row[4] < np.inf for row in predicted)


def test_prediction_falls_back_to_reported_count_with_single_snapshot(spark, odd_data):
    snapshot_df = filter_snapshot(TableReader(spark, odd_data).snapshots, day(29))
    predicted = collect_rows(
        predict_revised_counts(snapshot_df, day(29)), "visits", "predicted_visits"
    )
    assert predicted and all(
        prediction == max(visits, 0) for visits, prediction in predicted
    )


def test_excluded_runs_score_higher_in_held_out_week(spark):
    data_dir = data_folder("sf0.1")
    holdout = (
        connect_duckdb(data_dir)
        .sql(quality_sql.DIAGNOSTICS_BY_RUN)
        .filter("production_date = '2025-01-29'")
    )
    labels = {
        row[:2]: row[2]
        for row in holdout.select("job_id, task_id, excluded").fetchall()
    }
    scores = {
        row[2:4]: row[4]
        for row in collect_rows(predictions.learn_review_exclusions(spark, data_dir))
    }
    assert scores.keys() == labels.keys()
    positives, negatives = (
        [scores[task] for task in scores if labels[task] == label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 > 0.8


def test_current_week_exclusions_do_not_leak_into_scores(spark, odd_data):
    tables = TableReader(spark, odd_data)

    def compute_scores(condition):
        exclusions = tables.exclusions.filter(condition)
        return collect_rows(
            score_withholding(
                get_latest_weekly_runs(tables.metadata),
                tables.diagnostics,
                exclusions,
                day(29),
            )
        )

    baseline_scores = compute_scores("true")
    assert (
        all(0 <= row[-1] <= 1 for row in baseline_scores)
        and len({row[-1] for row in baseline_scores}) > 1
    )
    assert_same_rows(compute_scores("production_date < '2025-01-29'"), baseline_scores)
    assert (
        len({row[-1] for row in compute_scores("production_date >= '2025-01-29'")}) == 1
    )


def test_isotonic_fit_pools_non_monotonic_bins(table):
    bins = [
        ("a", 0, 4, 1),
        ("a", 30, 2, 2),
        ("a", 50, 2, 1),
        ("a", 60, 4, 0),
        ("a", 100, 1, 1),
        ("b", 10, 2, 1),
    ]
    fitted_df = isotonic_fit(
        table("disease string, p_percent int, n_examples bigint, n_hits bigint", *bins)
    )
    assert_same_rows(
        fitted_df,
        [(*row, fit) for row, fit in zip(bins, [0.25, 0.375, 0.375, 0.375, 1.0, 0.5])],
    )


def assert_valid_clusters(clustered_df, curves: dict[tuple, list[float]]) -> None:
    assignments = {row[:3]: row[3:] for row in collect_rows(clustered_df)}
    assert assignments.keys() == curves.keys()
    points = np.array([curves[key] for key in assignments])
    mean_rt, labels, distances = np.array(list(assignments.values())).T
    assert set(labels) <= {0, 1, 2, 3}
    centres = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assert mean_rt == pytest.approx(points.mean(axis=1))
    assert distances == pytest.approx(
        np.linalg.norm(points - [centres[label] for label in labels], axis=1), abs=1e-9
    )

    min_distances = np.min(
        [np.linalg.norm(points - centre, axis=1) for centre in centres.values()], axis=0
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    quartiles = np.array_split(
        points[np.argsort(mean_rt, kind="stable")], min(4, len(points))
    )
    assert (distances**2).sum() <= 1.1 * sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    ) + 1e-9


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1", "odd"])
def test_clusters_converge_and_meet_quartile_baseline_inertia(spark, odd_data, size):
    data_dir = odd_data if size == "odd" else data_folder(size)
    curves = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir)
        .sql(predictions_sql.RECENT_RT_CURVES)
        .fetchall()
    }
    assert_valid_clusters(predictions.cluster_rt_trajectories(spark, data_dir), curves)


@pytest.mark.parametrize(
    "levels",
    [[1], [1] * 6, [0.5, 1, 1.5], [0.5, 0.5, 1, 2, 3], [1, 1, 2, 2, 2, 2, 2, 9]],
)
def test_clustering_handles_few_or_identical_curves(table, levels):
    runs = [run_of(str(index)) for index in range(len(levels))]
    rows = [
        {
            **run,
            "_variable": "Rt",
            "_width": 0.5,
            "reference_date": day(day_num),
            "value": level,
        }
        for run, level in zip(runs, levels)
        for day_num in range(15, 29)
    ]
    curves = {
        (day(29), run["geo_value"], "Influenza"): [level] * 14
        for run, level in zip(runs, levels)
    }
    assert_valid_clusters(
        cluster_trajectories(table(TASK_METADATA, *runs), table(TASK_SUMMARIES, *rows)),
        curves,
    )


def test_injected_anomalies_are_flagged_with_correct_signal(table):
    # Synthetic series: one location per signal, named after its injected anomaly, plus 20 without anomalies.
    rng = random.Random(0)
    geos = [*SIGNALS, *[f"sound {index}" for index in range(20)]]
    snapshots, summaries = [], []
    for geo in geos:
        for day_num in range(-20, 29):
            baseline = 100 + rng.randint(-5, 5)
            current = baseline + 400 * (geo == "spike" and day_num == 25)
            previous = (
                baseline
                + 400 * (geo == "retraction" and day_num == 18)
                - 30 * (geo == "late_revision")
            )
            base_row = {
                **run_of(geo),
                "reference_date": day(day_num),
                "metric": "count_ed_visits",
            }
            snapshots.append({**base_row, "facility_id": 1, "value": current})
            if day_num < 22:
                snapshots.append(
                    {
                        **base_row,
                        "facility_id": 1,
                        "value": previous,
                        "report_date": day(22),
                    }
                )
            if day_num < 10 or geo != "silent_facilities":
                snapshots.append({**base_row, "facility_id": 2, "value": 0})
            model_input = current + current * (geo == "input_mismatch")
            centre = current + 50 * (geo == "poor_fit")
            interval = {"_width": 0.95, "_lower": centre - 9, "_upper": centre + 9}
            summaries.append(
                {**base_row, "_variable": "processed_obs_data", "value": model_input}
            )
            summaries.append(
                {**base_row, "_variable": "expected_obs_cases", **interval}
            )

    runs = table(TASK_METADATA, *map(run_of, geos))
    signals = series_signals(
        runs,
        table(TASK_SUMMARIES, *summaries),
        table(VISIT_SNAPSHOTS, *snapshots),
        day(29),
    )
    scored = collect_rows(
        score_signals(signals), "geo_value", "main_signal", "is_anomalous", "priority"
    )
    assert len(scored) == len(geos)
    flagged = {geo: signal for geo, signal, is_anomalous, _ in scored if is_anomalous}
    assert flagged == {name: name for name in SIGNALS}
    assert {geo for geo, _, _, priority in scored if priority <= len(SIGNALS)} == set(
        SIGNALS
    )
