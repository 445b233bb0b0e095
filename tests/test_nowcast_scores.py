"""Tests that nowcast scores match across join strategies and that draws are not shuffled unnecessarily."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, collect_rows
from trendspark.operators.model_fit import nowcast_crps
from trendspark.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from trendspark.vocabulary import NOWCAST

RUNS_SCHEMA = "job_id string, task_id string, production_date date, geo_value string, disease string"
SAMPLES_SCHEMA = "job_id string, task_id string, _variable string, reference_date date, _draw int, value double"
TRUTHS_SCHEMA = "geo_value string, disease string, reference_date date, truth bigint"


@pytest.fixture
def scores(table, configure):
    """Score (task, geo) runs, given draws keyed by (task, date) and ground truth keyed by (geo, date)."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def score(runs, draws, truths):
        samples = [
            ("job", task, NOWCAST, date, 1, value)
            for (task, date), values in draws.items()
            for value in values
        ]
        return nowcast_crps(
            table(
                RUNS_SCHEMA,
                *[("job", task, day(29), geo, "Influenza") for task, geo in runs]
            ),
            table(SAMPLES_SCHEMA, *samples),
            table(
                TRUTHS_SCHEMA,
                *[
                    (geo, "Influenza", date, truth)
                    for (geo, date), truth in truths.items()
                ]
            ),
        ).select("geo_value", "n_values", "crps")

    return score


def test_ranking_reuses_size_bounded_join_partitions(scores, configure, capsys):
    configure({MAX_BROADCAST_ROWS.key: 10, MAX_GROUP_ROWS.key: 200})
    dates = [day(i) for i in range(1000)]
    draws = {("task", date): [1.0, 2.0, 3.0, 4.0] for date in dates}
    scores_df = scores([("task", "AA")], draws, {("AA", date): 2 for date in dates})
    scores_df.explain()
    plan = capsys.readouterr().out
    operators = re.findall(r"- (Window|\w+Join|\w*Exchange) ", plan)
    assert (
        operators == ["Window", "ShuffledHashJoin", "Exchange", "Exchange"]
        and "_draw" not in plan
    )
    partition_ids, crps_values = zip(
        *collect_rows(scores_df.select(F.spark_partition_id(), "crps"))
    )
    assert (
        crps_values == (0.375,) * 1000
        and 5 * np.bincount(partition_ids).max() <= 2 * 200
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {MAX_BROADCAST_ROWS.key: 0},
        {MAX_BROADCAST_ROWS.key: 0, MAX_GROUP_ROWS.key: 2},
    ],
    ids=["broadcast", "shuffled", "spread"],
)
def test_edge_case_scores_match_across_join_strategies(scores, configure, limits):
    configure(limits)
    draws = {
        ("repeats", day(1)): [1.0, 1.0, 4.0, None, math.nan],
        ("repeats", day(2)): [9.0],
        ("repeats", None): [9.0],
        ("single", day(1)): [7.0],
        ("unusable", day(1)): [None, math.inf],
        ("loser", day(1)): [9.0],
        (None, day(1)): [9.0],
    }
    truths = {
        (geo, date): 2
        for geo in ["AA", "BB", "CC", "DD", "EE", None]
        for date in (day(1), None)
    }
    runs = [
        ("repeats", "AA"),
        ("single", "BB"),
        ("single", "CC"),
        ("unusable", "DD"),
        (None, "EE"),
        ("single", None),
    ]
    assert_same_rows(
        scores(runs, draws, truths), [("AA", 3, 2 / 3), ("BB", 1, 5.0), ("CC", 1, 5.0)]
    )
    duplicate_geo_runs = [
        ("repeats", "AA"),
        ("single", "AA"),
        ("single", "BB"),
        ("single", "BB"),
    ]
    assert_same_rows(
        scores(duplicate_geo_runs, draws, truths), [("AA", 4, 15 / 16), ("BB", 2, 5.0)]
    )
    assert scores(runs, {}, truths).isEmpty() and scores(runs, draws, {}).isEmpty()
