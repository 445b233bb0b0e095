"""Predict the revised counts of the last seven days as they will be reported a week later."""

import json
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.numbers import total
from trendspark.operators.snapshots import (
    SNAPSHOT_DAY_KEY,
    clean_snapshot,
    aggregate_location_counts,
    filter_snapshot,
)
from trendspark.vocabulary import DAY_KEY, SERIES_KEY, DAYS_PER_WEEK

# Each feature is a visit count for one series and day.
FEATURES = (
    # Reported visits: within a facility's normal range, above it, duplicated, and without a facility ID.
    "ordinary",
    "spiking",
    "repeated",
    "anonymous",
    # Baseline visits of the facilities that reported the day, that are late reporting it, and that are inactive.
    "usual_if_present",
    "usual_if_late",
    "usual_if_quiet",
)

# A facility's baseline is the mean over this lookback window, excluding the most recent week.
_BASELINE_DAYS = 21
# Regularization strengths: shrink revisions toward zero and per-location scale factors toward one.
_RIDGE_PENALTY = 50.0
_PLACE_PRIOR = 150.0


def predict_revised_counts(
    snapshots: DataFrame, report_date: date, n_iterations: int = 4
) -> DataFrame:
    """Return ``visits`` and ``predicted_visits`` for a snapshot's last week, training on it and earlier snapshots.

    The revision is a linear function of ``FEATURES`` for each reporting delay, scaled by a per-location factor
    that compares actual with fitted past revisions. Without training data the predicted revision is zero.
    """
    history = snapshots.filter(
        (F.col("report_date") <= report_date) & F.col("geo_value").isNotNull()
    )
    revised_counts = aggregate_location_counts(
        history.filter(_reporting_delay().between(DAYS_PER_WEEK + 1, 2 * DAYS_PER_WEEK))
    ).select(
        F.date_sub("report_date", DAYS_PER_WEEK).alias("report_date"),
        *DAY_KEY,
        F.col("visits").alias("later"),
    )
    dataset = _build_features(history).join(revised_counts, SNAPSHOT_DAY_KEY, "left")
    fitted = _fit(
        materialize(dataset.withColumn("revision", F.col("later") - F.col("visits"))),
        n_iterations,
    )

    weighted_fit = F.col("weight") * F.col("expected")
    factor = (F.sum(weighted_fit * F.col("revision")) + _PLACE_PRIOR) / (
        F.sum(weighted_fit * F.col("expected")) + _PLACE_PRIOR
    )
    geo_factors = (
        _training_examples(fitted)
        .groupBy("geo_value")
        .agg(F.greatest(factor, F.lit(0.0)).alias("factor"))
    )

    predicted = F.col("visits") + F.coalesce("factor", F.lit(1.0)) * F.col("expected")
    current = filter_snapshot(fitted, report_date).join(
        geo_factors, "geo_value", "left"
    )
    return current.select(
        *DAY_KEY, "visits", F.greatest(predicted, F.lit(0.0)).alias("predicted_visits")
    )


def _facility_days(snapshots: DataFrame) -> DataFrame:
    """Return one row per facility and day of each snapshot's last week, including unreported days."""
    delay, value = _reporting_delay(), F.col("value")
    daily_aggs = [
        F.struct(
            F.lit(days).alias("delay"),
            F.max(delay == days).alias("has_rows"),
            F.sum(F.when(delay == days, value)).alias("summed"),
            F.avg(F.when((delay == days) & (value >= 0), value)).alias("once"),
        )
        for days in range(1, DAYS_PER_WEEK + 1)
    ]
    baseline = F.avg(
        F.when(
            (delay > DAYS_PER_WEEK) & (value >= 0) & F.col("facility_id").isNotNull(),
            value,
        )
    )
    return (
        clean_snapshot(snapshots)
        .filter(delay.between(1, _BASELINE_DAYS))
        .groupBy("report_date", *SERIES_KEY, "facility_id")
        .agg(
            baseline.alias("usual"),
            F.max(delay <= DAYS_PER_WEEK).alias("is_active"),
            F.array(*daily_aggs).alias("week"),
        )
        .select("*", F.inline("week"))
    )


def _build_features(snapshots: DataFrame) -> DataFrame:
    """Compute ``visits`` and ``FEATURES`` for each snapshot's last week, skipping days without rows."""
    deduped_count = F.col("once")
    baseline = F.col("usual")
    has_facility_id = F.col("facility_id").isNotNull()
    spike_excess = total(
        F.when(
            deduped_count > baseline + 4 * F.sqrt(baseline + 1),
            deduped_count - baseline,
        )
    )
    daily_features = (
        _facility_days(snapshots)
        .groupBy("report_date", *SERIES_KEY, "delay")
        .agg(
            F.max("has_rows").alias("has_rows"),
            total("summed").alias("visits"),
            (total(F.when(has_facility_id, deduped_count)) - spike_excess).alias(
                "ordinary"
            ),
            spike_excess.alias("spiking"),
            total(F.col("summed") - deduped_count).alias("repeated"),
            total(F.when(~has_facility_id, deduped_count)).alias("anonymous"),
            total(F.when(deduped_count.isNotNull(), baseline)).alias(
                "usual_if_present"
            ),
            total(F.when(deduped_count.isNull() & F.col("is_active"), baseline)).alias(
                "usual_if_late"
            ),
            total(F.when(~F.col("is_active"), baseline)).alias("usual_if_quiet"),
        )
    )
    return daily_features.filter("has_rows").withColumn(
        "reference_date", F.date_sub("report_date", "delay")
    )


def _fit(dataset: DataFrame, n_iterations: int) -> DataFrame:
    """Fit by iteratively reweighted least squares, adding the ``expected`` revision and each row's final ``weight``.

    Each iteration solves one ridge regression per delay from seven rows of aggregated sums. Weighting examples by
    their inverse previous residual approximates least absolute deviations, so a few outliers do not dominate the fit.
    """
    terms = [*FEATURES, "revision"]
    products = [
        F.expr(f"sum(weight * {feature} * {term})")
        for feature in FEATURES
        for term in terms
    ]
    weight = 1 / (1 + F.abs(F.col("revision") - F.col("expected")))
    expected = sum(
        F.col("coefficients")[index] * F.col(feature)
        for index, feature in enumerate(FEATURES)
    )

    fitted = dataset.withColumn("expected", F.lit(0.0)).withColumn("weight", weight)
    for _ in range(n_iterations):
        coefs_by_delay = np.zeros((DAYS_PER_WEEK + 1, len(FEATURES)))
        for delay, *sums in (
            _training_examples(fitted).groupBy("delay").agg(*products).collect()
        ):
            moments = np.reshape(sums, (len(FEATURES), len(terms)))
            coefs_by_delay[delay] = (
                np.linalg.pinv(moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)))
                @ moments[:, -1]
            )
        coefficients = F.from_json(
            F.lit(json.dumps(coefs_by_delay.tolist())), "array<array<double>>"
        )[F.col("delay")]
        fitted = dataset.withColumn("coefficients", coefficients).withColumn(
            "expected", expected
        )
        fitted = fitted.withColumn("weight", weight)
    return fitted


def _training_examples(dataset: DataFrame) -> DataFrame:
    return dataset.filter(F.col("revision").isNotNull())


def _reporting_delay() -> Column:
    return F.datediff("report_date", "reference_date")
