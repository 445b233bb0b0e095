import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from trendspark.operators.asof import asof_join
from trendspark.operators.trends import assign_band, build_band_table
from trendspark.settings import MAX_GROUP_ROWS, MAX_SEARCHED_ROWS

LEFT = "group string, at double, key bigint"
RIGHT = "group string, since double, offer.name string"


@pytest.fixture(params=["searched", "swept"])
def route(request, lower_limit):
    if request.param == "swept":
        lower_limit(MAX_SEARCHED_ROWS, 0)
        lower_limit(MAX_GROUP_ROWS, 20)


def brute_force(left, right, direction, allow_exact):
    def sort_key(value):
        return (1, 0) if math.isnan(value) else (0, value)

    def is_match(at, since):
        return (
            allow_exact
            if sort_key(at) == sort_key(since)
            else (sort_key(since) > sort_key(at)) == (direction == "forward")
        )

    for group, at, key in left:
        candidates = [
            row[1:]
            for row in right
            if None not in (group, at, row[1]) and row[0] == group
        ]
        matches = sorted(
            (c for c in candidates if is_match(at, c[0])),
            key=lambda c: (sort_key(c[0]), c[1] or ""),
        )
        yield group, at, key, *(
            matches[0 if direction == "forward" else -1] if matches else (None, None)
        )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("direction", "allow_exact"),
    [(d, e) for d in ("backward", "forward") for e in (True, False)],
)
def test_asof_join_matches_brute_force_with_ties_nulls_and_hot_key(
    table, route, direction, allow_exact
):
    rng = random.Random(6)
    asof_keys = [None, math.nan, math.inf, -math.inf, *map(float, range(30))]
    left = [
        (rng.choice([None, *"aaabcx"]), rng.choice(asof_keys), n % 150)
        for n in range(200)
    ]
    left += [("a", 7.0, 0)] * 100
    right = [
        tuple(map(rng.choice, ([None, *"aabcy"], asof_keys, [None, *"pq"])))
        for _ in range(60)
    ]
    right += [("a", 7.0, name) for name in "abcdefghijklmnopqrstuvwxyz"]
    joined_df = asof_join(
        table(LEFT, *left),
        table(RIGHT, *right),
        "at",
        "since",
        ["group"],
        direction,
        allow_exact,
    )
    assert_same_rows(joined_df, brute_force(left, right, direction, allow_exact))
    assert not re.search("Join|Cartesian|AS entries", get_executed_plan(joined_df))


def test_asof_join_respects_tolerance_and_handles_empty_inputs(table, route):
    noon = datetime(2025, 1, 29, 12)
    left_df = table(
        "at timestamp", *[(noon + timedelta(hours=hours),) for hours in (-1, 2, 3)]
    )
    right_df = table("since timestamp", (noon,))
    joined_df = asof_join(
        left_df, right_df, "at", "since", tolerance=timedelta(hours=2)
    )
    assert collect_rows(joined_df.orderBy("at"), "since") == [(None,), (noon,), (None,)]
    assert (
        collect_rows(asof_join(left_df, right_df.limit(0), "at", "since"), "since")
        == [(None,)] * 3
    )
    assert collect_rows(asof_join(left_df.limit(0), right_df, "at", "since")) == []


def test_hot_key_is_distributed_across_partitions(spark, lower_limit):
    lower_limit(MAX_SEARCHED_ROWS, 10)
    lower_limit(MAX_GROUP_ROWS, 1000)
    left_df = spark.range(30_000, numPartitions=30).select(
        F.least("id", F.lit(5000)).cast("int").alias("at")
    )
    joined_df = asof_join(
        left_df, spark.range(0, 6000, 10).toDF("since"), "at", "since"
    )
    mismatch_count = F.count_if(
        ~F.col("since").eqNullSafe(F.col("at") - F.col("at") % 10)
    )
    partition_stats = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), mismatch_count)
    )
    assert sum(n for _, n, _ in partition_stats) == 30_000 and all(
        n < 12_000 and not n_mismatches for _, n, n_mismatches in partition_stats
    )


def test_band_lookup_table_matches_default_thresholds_without_shuffle(spark, table):
    boundaries = [0.0, 0.1, 0.25, 0.75, 0.9, 1.0]
    values = [
        None,
        math.nan,
        *boundaries,
        *[math.nextafter(bound, toward) for bound in boundaries for toward in (-1, 2)],
    ]
    trends_df = table("p_growing double", *[(value,) for value in values])
    banded_df = assign_band(trends_df, build_band_table(spark))
    assert_same_rows(banded_df, assign_band(trends_df))
    assert "hashpartitioning" not in get_executed_plan(banded_df)


def test_assign_band_supports_per_disease_thresholds(table):
    bands_df = table(
        "disease string, upper_threshold double, cat string",
        ("RSV", 0.8, "low"),
        ("Flu", 0.9, "high"),
    )
    trends_df = table(
        "disease string, p_growing double", ("RSV", 0.8), ("RSV", 0.85), ("Flu", 0.85)
    )
    assert collect_rows(assign_band(trends_df, bands_df, by=["disease"]), "cat") == [
        ("low",),
        (None,),
        ("high",),
    ]
    with pytest.raises(ValueError, match="Both tables have disease"):
        assign_band(trends_df, bands_df)
