"""Calibrate a real-time growth probability to the probability that next week's run confirms growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.trends import compute_daily_trends, with_next_week_outcome
from trendspark.vocabulary import DAYS_PER_WEEK


def fit_recalibration(selected_runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Fit ``p_calibrated`` by isotonic regression, per disease and 1% bin of growth probability.

    The training examples are the last seven days of each run. They are aggregated into bins first, so the fit
    itself processes at most 101 rows per disease.
    """
    examples = with_next_week_outcome(
        compute_daily_trends(selected_runs, samples, "report_date")
    ).filter(F.datediff("report_date", "reference_date").between(1, DAYS_PER_WEEK))
    # Use integer division: floating-point error would put a ratio such as 29/100 in the bin below.
    percent = F.expr("100 * n_growing div n_draws").cast("int").alias("p_percent")
    bins = examples.groupBy("disease", percent).agg(
        F.count("*").alias("n_examples"), F.sum("outcome").alias("n_hits")
    )
    return isotonic_fit(bins).select(
        "disease", "p_percent", "n_examples", "p_calibrated"
    )


def isotonic_fit(bins: DataFrame) -> DataFrame:
    """Add ``p_calibrated``, the non-decreasing least-squares fit to the hit rate ``n_hits / n_examples``.

    Uses the max-min formula: a bin's fitted value is the maximum, over all start bins at or before it, of the
    minimum hit rate of any range from that start to the bin or beyond.
    """
    window = Window.partitionBy("disease").orderBy("p_percent")
    cum_n = F.sum("n_examples").over(window)
    cum_hits = F.sum("n_hits").over(window)
    prefix_sums = bins.withColumns(
        {
            "before": F.struct(
                (cum_n - F.col("n_examples")).alias("n"),
                (cum_hits - F.col("n_hits")).alias("hits"),
            ),
            "through": F.struct(cum_n.alias("n"), cum_hits.alias("hits")),
        }
    )
    ranges = prefix_sums.withColumns(
        {
            "starts": F.collect_list("before").over(window),
            "ends": F.collect_list("through").over(
                window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
            ),
        }
    )

    def min_hit_rate(start: Column) -> Column:
        return F.array_min(
            F.transform(
                "ends",
                lambda end: (end["hits"] - start["hits"]) / (end["n"] - start["n"]),
            )
        )

    return ranges.select(
        *bins.columns,
        F.array_max(F.transform("starts", min_hit_rate)).alias("p_calibrated")
    )
