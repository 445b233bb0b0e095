"""Epidemic growth probabilities and changes in trend category across days and releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.functions.bands import (
    band_field,
    exceeds,
    fill_not_estimated,
    trend_category,
)
from trendspark.functions.numbers import total
from trendspark.functions.rules import any_of, explode_literals
from trendspark.operators.asof import asof_join
from trendspark.operators.runs import join_run_metadata
from trendspark.operators.summaries import final_dates, is_variable
from trendspark.vocabulary import (
    DAY_KEY,
    GROWTH_THRESHOLD,
    NOT_ESTIMATED,
    RT,
    RUN_KEY,
    SERIES_KEY,
    TASK_KEY,
    TREND_BANDS,
    DAYS_PER_WEEK,
    TrendBand,
)

TASK_DAY_KEY = [*TASK_KEY, "reference_date"]
TREND_INPUT_COLUMNS = [*DAY_KEY, "_variable", "value"]
BAND_COLUMNS = {
    "cat": "string",
    "hex": "string",
    "lower_threshold": "double",
    "upper_threshold": "double",
}
TREND_COLUMNS = {
    "geo_value": "string",
    "disease": "string",
    "reference_date": "date",
    "p_growing": "double",
    "five_cat_p_growing": "string",
}


def select_rt_draws(samples: DataFrame, keys: Sequence[str] = DAY_KEY) -> DataFrame:
    """Select ``keys`` and the reproduction number draws, aliased as ``Rt``."""
    return samples.filter(is_variable(RT)).select(*keys, F.col("value").alias(RT))


def growth_counts(
    samples: DataFrame, keys: Sequence[str], threshold: float = GROWTH_THRESHOLD
) -> DataFrame:
    """Count all Rt draws (``n_draws``) and those above the threshold (``n_growing``) per key.

    Null and duplicate draws are included. Only the two counts per key are shuffled, never the raw draws.
    """
    return (
        select_rt_draws(samples, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_draws"),
            F.count_if(exceeds(F.col(RT), threshold)).alias("n_growing"),
        )
    )


def classify_growth(counts: DataFrame) -> DataFrame:
    """Add ``p_growing`` and its category. Dividing integer counts once avoids rounding errors at band thresholds."""
    probabilities = counts.withColumn(
        "p_growing", F.col("n_growing") / F.col("n_draws")
    )
    return probabilities.withColumn(
        "five_cat_p_growing", trend_category(F.col("p_growing"))
    )


def compute_growth_probability(
    samples: DataFrame, threshold: float = GROWTH_THRESHOLD
) -> DataFrame:
    """Compute the growth probability and category per location, disease and day from merged draws."""
    return classify_growth(growth_counts(samples, DAY_KEY, threshold)).select(
        *TREND_COLUMNS
    )


def row_tallies(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count draws like :func:`growth_counts`, but keep all keys and add ``n_usable``: rows with no null trend input.

    If ``weight`` is given, each row is weighted by that column.
    """

    def count_if(condition: Column) -> Column:
        return total(F.when(condition, F.col(weight) if weight else 1))

    return df.groupBy(*keys).agg(
        count_if(~any_of(F.col(name).isNull() for name in TREND_INPUT_COLUMNS)).alias(
            "n_usable"
        ),
        count_if(is_variable(RT)).alias("n_draws"),
        count_if(is_variable(RT) & exceeds(F.col("value"), GROWTH_THRESHOLD)).alias(
            "n_growing"
        ),
    )


def compute_pooled_trends(counts: DataFrame) -> DataFrame:
    """Build the trend table from :func:`row_tallies` output grouped by any key that includes the series and day."""
    pooled = counts.groupBy(*DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_draws", "n_growing")]
    )
    return classify_growth(pooled.filter(F.col("n_draws") > 0)).select(*TREND_COLUMNS)


def growth_by_release(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute trends and ``n_draws`` for multiple releases, grouped by each run's ``release_name``."""
    task_counts = growth_counts(samples, [*TASK_KEY, *DAY_KEY])
    pooled = (
        task_counts.join(runs.select(*TASK_KEY, "release_name"), TASK_KEY)
        .groupBy("release_name", *DAY_KEY)
        .agg(F.sum("n_draws").alias("n_draws"), F.sum("n_growing").alias("n_growing"))
    )
    return classify_growth(pooled).drop("n_growing")


def sort_trends(trends: DataFrame) -> DataFrame:
    """Sort a trend table for publication."""
    return trends.orderBy(*DAY_KEY)


def build_band_table(
    spark: SparkSession, bands: Sequence[TrendBand] = (*TREND_BANDS, NOT_ESTIMATED)
) -> DataFrame:
    """Build a lookup table of bands, defaulting to the legend of the published map."""
    rows = [
        F.struct(
            *[
                F.lit(getattr(band, name)).cast(dtype).alias(name)
                for name, dtype in BAND_COLUMNS.items()
            ]
        )
        for band in bands
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def assign_band(
    trends: DataFrame,
    bands: DataFrame | Sequence[TrendBand] = TREND_BANDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the name, colour and thresholds of the first band whose ``upper_threshold`` is at least ``p_growing``.

    This is a forward as-of join, so a band with a null upper threshold is never assigned. A band DataFrame may be
    any size, have extra columns and vary ``by`` columns such as the disease. Literal bands need no Spark job.
    """
    if isinstance(bands, DataFrame):
        return asof_join(
            trends, bands, "p_growing", "upper_threshold", by, direction="forward"
        )
    return trends.withColumns(
        {
            field: band_field(F.col("p_growing"), field, bands)
            for field in TrendBand._fields
        }
    )


def compute_daily_trends(
    runs: DataFrame, samples: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute the trend per run and day, joined with the run metadata."""
    return join_run_metadata(
        classify_growth(growth_counts(samples, TASK_DAY_KEY)), runs, *extra_cols
    )


def compute_current_trends(
    runs: DataFrame, summaries: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each run's published trend, taken from its final date. Runs without one are dropped."""
    return compute_daily_trends(runs, samples).join(
        final_dates(summaries), TASK_DAY_KEY, "left_semi"
    )


def with_next_week_outcome(trends: DataFrame) -> DataFrame:
    """Add an ``outcome`` column, keeping only the daily trends that the next week's run re-estimates.

    The outcome is 1 if that run, which has more complete data for the day, estimates ``p_growing`` above
    0.5, and 0 otherwise.
    """
    next_week_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy(F.unix_date("production_date"))
        .rangeBetween(DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    with_outcome = trends.withColumn(
        "outcome", (F.max("p_growing").over(next_week_window) > 0.5).cast("int")
    )
    return with_outcome.filter(F.col("outcome").isNotNull())


def compute_trend_calibration(
    latest_runs: DataFrame, summaries: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute how often the next week's run confirmed growth, and the Brier score, per disease and published category."""
    predictions = with_next_week_outcome(
        compute_daily_trends(latest_runs, samples)
    ).join(final_dates(summaries), TASK_DAY_KEY, "left_semi")
    return predictions.groupBy(
        "disease", F.col("five_cat_p_growing").alias("category")
    ).agg(
        F.count("*").alias("n_calls"),
        F.avg("p_growing").alias("mean_p"),
        F.avg("outcome").alias("outcome_rate"),
        F.avg((F.col("p_growing") - F.col("outcome")) ** 2).alias("brier"),
    )


def count_trend_transitions(
    latest_runs: DataFrame, summaries: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count locations per week-over-week category transition, for releases that have one a week earlier."""
    categories = classify_growth(growth_counts(samples, TASK_DAY_KEY)).join(
        final_dates(summaries), TASK_DAY_KEY, "left_semi"
    )
    published = latest_runs.select(*TASK_KEY, *RUN_KEY).join(
        categories, TASK_KEY, "left"
    )

    # Each run supplies to_category for its own week and from_category for the next.
    category = F.col("five_cat_p_growing")
    is_previous_week = F.col("days_ago") == DAYS_PER_WEEK
    transitions = (
        published.withColumn("days_ago", explode_literals([0, DAYS_PER_WEEK]))
        .groupBy(
            F.date_add("production_date", "days_ago").alias("production_date"),
            *SERIES_KEY
        )
        .agg(
            fill_not_estimated(F.max(F.when(is_previous_week, category))).alias(
                "from_category"
            ),
            fill_not_estimated(F.max(F.when(~is_previous_week, category))).alias(
                "to_category"
            ),
            F.max(is_previous_week).alias("ran_before"),
            F.max(~is_previous_week).alias("ran_now"),
        )
    )
    counts = transitions.groupBy(
        "production_date", "disease", "from_category", "to_category"
    ).agg(
        F.count("*").alias("n_places"),
        F.max("ran_before").alias("ran_before"),
        F.max("ran_now").alias("ran_now"),
    )
    # Window partitions are small: each week has at most 36 rows per disease.
    week_window = Window.partitionBy("production_date")
    flagged = counts.withColumn(
        "compared",
        F.max("ran_before").over(week_window) & F.max("ran_now").over(week_window),
    )
    return flagged.filter("compared").drop("compared", "ran_before", "ran_now")


def compute_trend_streaks(trends: DataFrame) -> DataFrame:
    """Group each run's daily trends into streaks of consecutive days in the same category (gaps and islands)."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("reference_date")
    is_consecutive = F.lag("reference_date").over(run_window) == F.date_sub(
        "reference_date", 1
    )
    lagged = trends.withColumnRenamed("five_cat_p_growing", "category").withColumn(
        "yesterday", F.when(is_consecutive, F.lag("category").over(run_window))
    )
    is_streak_start = ~F.col("category").eqNullSafe(F.col("yesterday"))
    streaks = (
        lagged.withColumn("streak", F.count_if(is_streak_start).over(run_window))
        .groupBy(*RUN_KEY, "streak", "category")
        .agg(
            F.min("reference_date").alias("start_date"),
            F.max("reference_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max(F.when(is_streak_start, F.col("yesterday"))).alias(
                "previous_category"
            ),
        )
    )
    return streaks.select(
        *RUN_KEY, "start_date", "end_date", "n_days", "category", "previous_category"
    )
