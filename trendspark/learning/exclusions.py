"""Predict which runs of a new release will be withheld, from the decisions on earlier releases."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.times import utc_date
from trendspark.operators.diagnostics import with_diagnostics
from trendspark.operators.publication import flag_excluded
from trendspark.vocabulary import RUN_KEY, SERIES_KEY, TASK_KEY


def score_withholding(
    selected_runs: DataFrame,
    diagnostics: DataFrame,
    exclusions: DataFrame,
    production_date: date,
) -> DataFrame:
    """Predict ``p_withheld`` for each run of ``production_date`` with a logistic regression trained on earlier runs.

    Missing feature values are imputed with the training mean. If the training runs were all withheld or all
    released, every run gets the Laplace-smoothed base rate.
    """
    week = F.col("production_date")
    features = _feature_columns()
    labelled = flag_excluded(
        with_diagnostics(selected_runs.filter(week <= production_date), diagnostics),
        exclusions,
    )
    runs = materialize(
        labelled.select(
            *RUN_KEY,
            *TASK_KEY,
            F.when(week < production_date, F.col("excluded").cast("double")).alias(
                "label"
            ),
            *[feature.cast("double").alias(name) for name, feature in features.items()],
        )
    )
    is_train = F.col("label").isNotNull()
    n_train, n_withheld, *means = (
        runs.filter(is_train)
        .agg(F.count("*"), F.count_if(F.col("label") == 1), *map(F.avg, features))
        .first()
    )
    runs = runs.fillna({name: mean or 0.0 for name, mean in zip(features, means)})

    p_withheld = F.lit((n_withheld + 1) / (n_train + 2))
    if 0 < n_withheld < n_train:
        examples = runs.filter(is_train).select(
            "label", array_to_vector(F.array(*features)).alias("features")
        )
        # The features are highly correlated, so strong regularization stabilizes the fit at little cost.
        model = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(examples)
        terms = [
            weight * F.col(name)
            for name, weight in zip(features, model.coefficients.toArray().tolist())
        ]
        p_withheld = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return runs.filter(~is_train).select(
        *SERIES_KEY, *TASK_KEY, p_withheld.alias("p_withheld")
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions. Metrics span orders of magnitude, so they are clipped and log-transformed."""

    def clipped_log(metric: Column, lower: float = 1e-4, upper: float = 1.0) -> Column:
        return F.when(
            metric.isNotNull(),
            F.log(F.least(F.greatest(metric, F.lit(lower)), F.lit(upper))),
        )

    return {
        "log_rejected": clipped_log(1 - F.col("mean_accept_stat")),
        "log_divergent": clipped_log(F.col("p_divergent")),
        "log_max_treedepth": clipped_log(F.col("p_max_treedepth")),
        "log_high_rhat": clipped_log(F.col("p_high_rhat")),
        "log_seconds": clipped_log(F.col("elapsed_seconds"), 1.0, 1e6),
        "ran_late": utc_date(F.col("run_at")) > F.col("production_date"),
    }
