import math

from tests.support import assert_same_rows, day, collect_rows
from trendspark.operators import trends
from trendspark.sources.schemas import TASK_SAMPLES
from trendspark.sources.tables import TableReader


def draws(values, geo_value: str = "AA", variable: str = "Rt") -> list[dict]:
    key_fields = {
        "geo_value": geo_value,
        "disease": "Influenza",
        "reference_date": day(28),
        "_variable": variable,
    }
    return [{**key_fields, "value": value} for value in values]


def test_growth_threshold_is_exclusive_and_null_draws_count_in_denominator(table):
    samples_df = table(
        TASK_SAMPLES,
        *draws([0.8, 1.0, 1.2, None]),
        *draws([math.nan], "BB"),
        *draws([9.0], variable="rt")
    )
    assert_same_rows(
        trends.compute_growth_probability(samples_df).drop("disease", "reference_date"),
        [("AA", 0.25, "Likely Declining"), ("BB", 1.0, "Growing")],
    )


def test_band_upper_bound_is_inclusive(table):
    expected = {
        0: "Declining",
        2: "Declining",
        3: "Likely Declining",
        5: "Likely Declining",
        6: "Not Changing",
    }
    expected |= {
        15: "Not Changing",
        16: "Likely Growing",
        18: "Likely Growing",
        19: "Growing",
    }
    rows = [
        row
        for n_above in expected
        for row in draws([1.1] * n_above + [0.9] * (20 - n_above), str(n_above))
    ]
    actual = collect_rows(
        trends.compute_growth_probability(table(TASK_SAMPLES, *rows)),
        "geo_value",
        "five_cat_p_growing",
    )
    assert {int(n_above): category for n_above, category in actual} == expected


def test_growth_threshold_is_configurable(table):
    samples_df = table(TASK_SAMPLES, *draws([1.1, 1.3]))
    assert collect_rows(
        trends.compute_growth_probability(samples_df, threshold=1.2), "p_growing"
    ) == [(0.5,)]


def test_bands_are_assigned_by_upper_bound_only(table):
    banded_df = trends.assign_band(
        table("p_growing double", (-0.1,), (0.1,), (1.0,), (1.1,), (None,))
    )
    declining, null_band = ("Declining", "#006166", 0.0, 0.1), (None,) * 4
    growing = (1.0, "Growing", "#6d085a", 0.9, 1.0)
    assert_same_rows(
        banded_df,
        [
            (-0.1, *declining),
            (0.1, *declining),
            growing,
            (1.1, *null_band),
            (None, *null_band),
        ],
    )


def test_trends_are_invariant_to_repartitioning_and_duplicating_all_rows(
    spark, odd_data
):
    samples_df = TableReader(spark, odd_data).samples
    duplicated_df = samples_df.union(samples_df).repartition(5)
    assert_same_rows(
        trends.compute_growth_probability(duplicated_df),
        trends.compute_growth_probability(samples_df),
    )


def test_trends_are_sorted_by_location_disease_and_date(spark, odd_data):
    sorted_df = trends.sort_trends(
        trends.compute_growth_probability(TableReader(spark, odd_data).samples)
    )
    keys = collect_rows(sorted_df, "geo_value", "disease", "reference_date")
    assert keys == sorted(keys)
