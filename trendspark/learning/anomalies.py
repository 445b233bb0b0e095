"""Compute unsupervised anomaly scores for each series of a release.

The signals are what an analyst looks for in the anomaly report's charts. Each is standardized across the
disease's locations, so a holiday that affects all of them does not raise any score.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.numbers import total
from trendspark.functions.times import lookback_start
from trendspark.operators.joins import prepare_lookup, union_by_name
from trendspark.operators.model_fit import (
    join_inputs_with_counts,
    count_interval_misses,
    filter_place_runs,
)
from trendspark.operators.ordering import rank_descending
from trendspark.operators.reporting import with_baseline
from trendspark.operators.snapshots import (
    SNAPSHOT_DAY_KEY,
    clean_snapshot,
    filter_snapshot,
    get_previous_week_date,
)
from trendspark.vocabulary import (
    DAY_KEY,
    NATIONAL_GEO_VALUE,
    SERIES_KEY,
    TASK_KEY,
    DAYS_PER_WEEK,
)

# Maps each signal (0 for a clean series) to the minimum spread assumed across locations. Without
# that floor, a signal that is 0 nearly everywhere would make any nonzero value look extreme.
SIGNALS = {
    # The largest deviation of a daily count from the surrounding days, in units of count noise.
    "spike": 1.0,
    # The largest downward revision of a daily count in the new snapshot, in the same units.
    "retraction": 1.0,
    # The share of visits over two weeks old, which should be stable, that changed since last week.
    "late_revision": 0.02,
    # The share of facilities that reported earlier in the period but not in the last week.
    "silent_facilities": 0.05,
    # The share of days whose count falls outside the model's 95% interval.
    "poor_fit": 0.05,
    # The relative difference in visits between the model's input and the snapshot.
    "input_mismatch": 0.02,
}

# The standard outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
OUTLIER_SCORE = 3.5
_NORMAL_IQR = 1.349


def series_signals(
    runs: DataFrame, summaries: DataFrame, snapshots: DataFrame, report_date: date
) -> DataFrame:
    """Compute ``SIGNALS`` for every location and disease with a run or with visits. Undefined signals are null."""
    recent = clean_snapshot(snapshots, lookback_start(F.lit(report_date))).filter(
        F.col("report_date").isin(report_date, get_previous_week_date(report_date))
        & (F.col("reference_date") < F.col("report_date"))
        & (F.col("geo_value") != NATIONAL_GEO_VALUE)
    )
    counts = materialize(
        recent.groupBy(*SNAPSHOT_DAY_KEY).agg(total("value").alias("visits"))
    )
    current = filter_snapshot(counts, report_date)
    signals = [
        filter_place_runs(runs).select(*SERIES_KEY, *TASK_KEY),
        _spike_signal(current),
        _revision_signals(
            current, filter_snapshot(counts, get_previous_week_date(report_date))
        ),
        _silent_facility_signal(filter_snapshot(recent, report_date)),
        count_interval_misses(runs, summaries, current).select(
            *SERIES_KEY, F.col("share_outside").alias("poor_fit")
        ),
        _input_mismatch_signal(join_inputs_with_counts(runs, summaries, counts)),
    ]
    return (
        union_by_name(signals)
        .groupBy(*SERIES_KEY)
        .agg(*[F.max(name).alias(name) for name in [*TASK_KEY, *SIGNALS]])
    )


def score_signals(signals: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal``, ``is_anomalous`` and the ``priority`` within the disease.

    A signal's score is its robust z-score relative to the disease's median, floored at zero. The
    anomaly score is the L2 norm of these scores, so several mild anomalies add up.
    """
    signals = materialize(signals)
    quartiles = signals.groupBy("disease").agg(
        *[
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
            for name in SIGNALS
        ]
    )

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(SIGNALS[name]))
        return F.greatest((F.col(name) - median) / spread, F.lit(0.0))

    scores = {name: F.col(f"{name}_score") for name in SIGNALS}
    top_signal = F.greatest(
        *[
            F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    scored = (
        signals.join(prepare_lookup(quartiles), "disease")
        .withColumns({f"{name}_score": robust_z_score(name) for name in SIGNALS})
        .select(
            *signals.columns,
            F.sqrt(sum(score * score for score in scores.values())).alias(
                "anomaly_score"
            ),
            F.when(top_signal["score"] > 0, top_signal["name"]).alias("main_signal"),
            (top_signal["score"] > OUTLIER_SCORE).alias("is_anomalous"),
        )
    )
    return rank_descending(scored, ["disease"], "anomaly_score", "priority")


def _spike_signal(counts: DataFrame) -> DataFrame:
    deviation = F.abs(F.col("visits") - F.col("baseline")) / F.greatest(
        _poisson_noise("baseline"), "spread"
    )
    return (
        with_baseline(counts).groupBy(*SERIES_KEY).agg(F.max(deviation).alias("spike"))
    )


def _revision_signals(current: DataFrame, previous: DataFrame) -> DataFrame:
    joined = current.join(
        previous.select(*DAY_KEY, F.col("visits").alias("earlier")), DAY_KEY
    )
    visits = F.col("visits")
    previous_visits = F.col("earlier")
    is_mature = F.datediff("report_date", "reference_date") > 2 * DAYS_PER_WEEK
    return joined.groupBy(*SERIES_KEY).agg(
        F.max(
            F.greatest(previous_visits - visits, F.lit(0)) / _poisson_noise("visits")
        ).alias("retraction"),
        _relative_difference(
            F.when(is_mature, visits), F.when(is_mature, previous_visits)
        ).alias("late_revision"),
    )


def _silent_facility_signal(visits: DataFrame) -> DataFrame:
    facilities = (
        visits.dropna(subset=["facility_id", "value"])
        .groupBy(*SERIES_KEY, "facility_id")
        .agg(F.min(F.datediff("report_date", "reference_date")).alias("days_silent"))
    )
    is_silent = (F.col("days_silent") > DAYS_PER_WEEK).cast("int")
    return facilities.groupBy(*SERIES_KEY).agg(
        F.avg(is_silent).alias("silent_facilities")
    )


def _input_mismatch_signal(daily_counts: DataFrame) -> DataFrame:
    mismatch = _relative_difference(F.col("model_input"), F.col("raw_count"))
    return (
        daily_counts.fillna(0)
        .groupBy(*SERIES_KEY)
        .agg(mismatch.alias("input_mismatch"))
    )


def _relative_difference(left: Column, right: Column) -> Column:
    return F.sum(F.abs(left - right)) / F.greatest(
        F.sum(F.greatest(left, right)), F.lit(1)
    )


def _poisson_noise(mean_col: str) -> Column:
    """Return the standard deviation of a Poisson count with the given mean, floored at 1."""
    return F.sqrt(F.greatest(mean_col, F.lit(1.0)))
