import math
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.support import assert_same_rows, day
from trendspark.functions import bits
from trendspark.functions.bands import trend_category
from trendspark.functions.labels import artifact_path, canonical_disease, ribbon_label
from trendspark.functions.numbers import has_width, is_finite, variance
from trendspark.functions.times import (
    parse_clock_time,
    parse_date,
    parse_run_at,
    release_friday,
    format_file_timestamp,
    utc_date,
)


def assert_maps(table, data_type: str, transform, expected: dict) -> None:
    input_df = table(f"x {data_type}", *[(value,) for value in expected])
    assert_same_rows(
        input_df.select("x", transform(F.col("x")).alias("y")), expected.items()
    )


def test_release_friday_maps_saturday_through_friday_to_week_end(table):
    fridays = [date(2025, 1, 31), date(2025, 2, 7), date(2025, 2, 14)]
    expected = {
        friday - timedelta(days=offset): friday
        for friday in fridays
        for offset in range(7)
    }
    assert_maps(table, "date", release_friday, expected)


def test_parse_run_at_accepts_supported_offset_formats(table):
    suffixes = [
        "T15:00:00",
        "T15:00:00Z",
        "T15:00:00+0000",
        "T10:00:00-05:00",
        "T10:00:00-0500",
        "T20:30:00+0530",
    ]
    expected = {f"2025-01-29{suffix}": datetime(2025, 1, 29, 15) for suffix in suffixes}
    assert_maps(table, "string", parse_run_at, expected)


def test_parse_run_at_returns_null_for_invalid_input(table):
    invalid_inputs = [
        None,
        "",
        "2025-01-29",
        "2025-01-29 15:00:00",
        "2025-02-30T15:00:00",
        "2025-01-29T24:00:00",
    ]
    invalid_inputs += [
        f"2025-01-29T15:00:00{suffix}"
        for suffix in [" ", "\n", ".5", "z", "+05", "+0560", "UTC"]
    ]
    assert_maps(table, "string", parse_run_at, dict.fromkeys(invalid_inputs))


def test_parse_clock_time_ignores_offset(table):
    assert_maps(
        table,
        "string",
        parse_clock_time,
        {"2025-01-29T10:00:00-05:00": datetime(2025, 1, 29, 10), "x": None},
    )


def test_parse_date_requires_strict_iso_date(table):
    expected = {
        "2025-01-29": day(29),
        "2025-1-29": None,
        "2025-02-30": None,
        "2025-01-29T00:00:00": None,
    }
    assert_maps(table, "string", parse_date, expected)


def test_utc_date_rolls_over_for_us_evening_run(table):
    expected = {"2025-01-29T22:00:00-0500": day(30), "2025-01-29T23:59:59Z": day(29)}
    expected["1969-12-31T23:59:59Z"] = date(1969, 12, 31)
    assert_maps(table, "string", lambda col: utc_date(parse_run_at(col)), expected)


def test_file_timestamp_is_utc_without_colons():
    assert (
        format_file_timestamp(
            datetime(2025, 1, 29, 5, tzinfo=timezone(timedelta(hours=-5)))
        )
        == "20250129T100000.000000Z"
    )


def test_trend_category_is_null_outside_unit_interval(table):
    expected = {
        0.0: "Declining",
        1.0: "Growing",
        -0.1: None,
        1.1: None,
        math.nan: None,
        None: None,
    }
    assert_maps(table, "double", trend_category, expected)


def test_is_finite(table):
    expected = {
        0.0: True,
        -1e308: True,
        math.inf: False,
        -math.inf: False,
        math.nan: False,
        None: None,
    }
    assert_maps(table, "double", is_finite, expected)


def test_equal_values_have_zero_variance_regardless_of_partitioning(spark):
    df = spark.range(0, 997, numPartitions=7).select((F.col("id") % 20 / 7).alias("x"))
    assert {row[1] for row in df.groupBy("x").agg(variance("x")).collect()} == {0.0}


def test_has_width_matches_single_precision_float(table):
    assert (
        table("_width float", (0.95,), (0.5,), (0.951,), (None,))
        .filter(has_width(0.95))
        .count()
        == 1
    )


def test_canonical_disease_renames_only_exact_legacy_name(table):
    expected = {
        "COVID-19/Omicron": "COVID-19",
        "COVID-19/omicron": "COVID-19/omicron",
        "RSV": "RSV",
        None: None,
    }
    assert_maps(table, "string", canonical_disease, expected)


def test_artifact_path_is_null_for_null_id(table):
    expected = {"t": "job/samples/t.parquet", None: None}
    assert_maps(
        table,
        "string",
        lambda task_id: artifact_path(F.lit("job"), "samples", task_id),
        expected,
    )


def test_ribbon_labels(table):
    formatted_widths = {0.5: "0.5", 0.949999988: "0.95", 1.0: "1.0"}
    expected = {
        width: f"Est. Total Interval: {text}"
        for width, text in formatted_widths.items()
    }
    assert_maps(table, "double", ribbon_label, expected)


def test_run_starts_finds_three_consecutive_days_in_bitmask(table):
    expected = {0b0111101110: [1, 5, 6], 0b11011: [], 0b111 << 60: [60]}
    assert_maps(
        table,
        "bigint",
        lambda mask: bits.set_bit_positions(bits.run_starts(mask, 3), bits.MAX_BITS),
        expected,
    )
