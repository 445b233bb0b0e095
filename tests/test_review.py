import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, day, collect_rows
from trendspark.operators import review, summaries
from trendspark.sources.schemas import SNAPSHOT_FILE, TASK_SUMMARIES
from trendspark.vocabulary import MODEL_INPUT, NOWCAST, REPORTED


def summary_row(
    variable: str, width: float | None, value: float = 10.0, **overrides
) -> dict:
    bounds = {"_lower": value - width, "_upper": value + width} if width else {}
    defaults = {
        "geo_value": "AA",
        "disease": "Influenza",
        "time": 1,
        "reference_date": day(28),
    }
    return {
        **defaults,
        "_variable": variable,
        "_width": width,
        "value": value,
        **bounds,
        **overrides,
    }


def make_review_inputs(
    table, *rows: dict, observed=(("AA", 28),)
) -> review.ReviewInputs:
    visits_df = table(
        SNAPSHOT_FILE,
        *[
            (day(n), geo_value, 1, "Influenza", "count_ed_visits", 9)
            for geo_value, n in observed
        ],
    )
    return review.ReviewInputs(
        table(TASK_SUMMARIES, *rows), visits_df, visits_df, day(29)
    )


def test_each_date_has_one_observation_and_one_interval_per_width(table):
    estimates = [
        summary_row(name, width, value)
        for name, value in [(REPORTED, 8), (NOWCAST, 12)]
        for width in (0.5, 0.95)
    ]
    inputs = make_review_inputs(table, summary_row(MODEL_INPUT, None, 7), *estimates)
    assert collect_rows(
        review.observation_series(inputs.observations, "AA", "Influenza")
    ) == [("AA", "Influenza", day(28), 9, 9, 7.0, 8.0, 12.0)]
    bounds_df = review.interval_series(inputs.intervals, "AA").select(
        "_width", f"_lower_{REPORTED}", f"_upper_{NOWCAST}"
    )
    assert_same_rows(bounds_df, [(0.5, 7.5, 12.5), (0.95, 7.05, 12.95)])
    assert review.interval_series(inputs.intervals, disease="COVID-19").isEmpty()


def test_intervals_end_at_latest_visit_date_across_locations(table):
    rows = [summary_row(NOWCAST, 0.5, reference_date=day(n)) for n in (27, 28, 29)]
    inputs = make_review_inputs(table, *rows, observed=[("AA", 20), ("BB", 28)])
    assert_same_rows(
        inputs.intervals.select("reference_date"), [(day(27),), (day(28),)]
    )


def test_date_with_two_time_indexes_yields_two_observations(table):
    inputs = make_review_inputs(
        table, summary_row(NOWCAST, 0.5), summary_row(NOWCAST, 0.5, time=2)
    )
    assert_same_rows(
        inputs.observations.select("geo_value", "time"),
        [("AA", 1), ("AA", 2), ("US", None)],
    )


def test_pivot_flags_duplicates_and_strict_mode_raises_even_on_count(table):
    duplicates_df = table(
        TASK_SUMMARIES, summary_row(NOWCAST, 0.5, 1), summary_row(NOWCAST, 0.5, 2)
    )
    assert collect_rows(
        summaries.pivot_summaries(duplicates_df), NOWCAST, REPORTED, "has_repeats"
    ) == [(2.0, None, True)]
    assert summaries.pivot_summaries(duplicates_df.limit(1), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="Repeated summary cell"):
        summaries.pivot_summaries(duplicates_df, strict=True).count()


def test_wide_summaries_are_sorted_by_disease_location_and_date(table):
    keys = [
        ("COVID-19", "BB", day(2)),
        ("Influenza", "AA", day(1)),
        ("Influenza", "AA", day(2)),
    ]
    rows = [
        summary_row(NOWCAST, 0.5, disease=name, geo_value=geo, reference_date=date)
        for name, geo, date in keys[::-1]
    ]
    wide_df = summaries.sort_wide_summaries(
        summaries.pivot_summaries(table(TASK_SUMMARIES, *rows))
    )
    assert collect_rows(wide_df, "disease", "geo_value", "reference_date") == keys


def test_ribbon_traces_upper_bound_then_lower_bound_in_reverse(table):
    first = summary_row(NOWCAST, 0.95, reference_date=day(1), _lower=1, _upper=3)
    second = summary_row(
        NOWCAST, 0.949999988, reference_date=day(2), _lower=2, _upper=5
    )
    vertices_df = make_review_inputs(table, second, first).ribbons.select(
        "position", "x", "y"
    )
    assert_same_rows(
        vertices_df,
        [(1, day(1), 3.0), (2, day(2), 5.0), (3, day(2), 2.0), (4, day(1), 1.0)],
    )


def test_each_panel_lists_national_series_first_and_only_once(table):
    rows = [
        summary_row("Rt", 0.5, geo_value=geo_value) for geo_value in ("AA", "US", "WW")
    ]
    excluded_rows = [
        summary_row("Rt", 0.5, geo_value="RR", disease="RSV"),
        summary_row("Rt", 0.5, reference_date=day(30)),
    ]
    panels_df = review.rt_with_national(
        table(TASK_SUMMARIES, *rows, *excluded_rows), day(29)
    )
    assert collect_rows(
        review.sort_national_first(review.rt_median_series(panels_df)),
        "panel_geo",
        "label",
    ) == [
        ("AA", "US Median"),
        ("AA", "AA Median"),
        ("RR", "US Median"),
        ("US", "US Median"),
        ("WW", "US Median"),
        ("WW", "WW Median"),
    ]


def test_band_series_selects_bounds_for_requested_width(table):
    rt_df = table(
        TASK_SUMMARIES,
        summary_row("Rt", 0.5, 1),
        summary_row("Rt", 0.95, 1),
        summary_row("Rt", 0.8, 1),
    )
    for width, expected in {
        0.95: ("AA 95% Width", 0.05, 1.95),
        0.5: ("AA 50% Width", 0.5, 1.5),
    }.items():
        assert_same_rows(
            review.rt_band_series(rt_df, width).select("label", "_lower", "_upper"),
            [expected],
        )
