"""Validate logged release job requests and resolve each one to the runs it selects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.rules import first_matching_rule
from trendspark.functions.times import parse_clock_time, release_friday, utc_date
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.runs import latest_runs, with_run_timestamp
from trendspark.vocabulary import RUN_KEY

_WEEK_SECONDS = 7 * 86_400
_WINDOW_COLUMNS = ["window_start", "window_end", "prod_date"]
_COUNT_COLUMNS = ["n_tasks", "n_jobs", "n_report_dates", "n_run_dates"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's time window, release date and ``fault``, which is null if its arguments are valid.

    Window bounds are parsed as UTC wall-clock times, ignoring any offset. Missing flags default to false.
    """
    parsed = requests.withColumns(
        {
            "window_start": parse_clock_time(F.col("min_runat")),
            "window_end": parse_clock_time(F.col("max_runat")),
            "release_date": release_friday(utc_date(F.col("received_at"))),
        }
    ).fillna(False, ["overwrite_blobs", "is_prod_run"])
    has_missing_arg = (
        F.col("release_name").isNull()
        | F.col("min_runat").isNull()
        | F.col("max_runat").isNull()
    )
    violations = {
        "missing_argument": has_missing_arg,
        "bad_time": F.col("window_start").isNull() | F.col("window_end").isNull(),
        "needs_overwrite": F.col("is_prod_run") & ~F.col("overwrite_blobs"),
    }
    return parsed.withColumn("fault", first_matching_rule(violations))


def join_requests_to_runs(
    validated_requests: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the runs selected by each valid request.

    Request windows and tasks are bucketed by week. This turns the range join into an equi-join, so a task
    is compared only with the requests that overlap its week.
    """
    start = F.col("window_start")
    end = F.col("window_end")
    windows = validated_requests.filter(
        F.col("fault").isNull() & (start <= end)
    ).select(
        "request_id",
        *_WINDOW_COLUMNS,
        F.explode(F.sequence(_week_bucket(start), _week_bucket(end))).alias("week"),
    )
    tasks = with_run_timestamp(metadata).withColumn(
        "week", _week_bucket(F.col("created_at"))
    )
    candidates = tasks.join(prepare_lookup(windows), "week").filter(
        F.col("run_at").between(start, end)
        & F.col("created_at").between(start, end)
        & (
            F.col("prod_date").isNull()
            | (F.col("prod_date") == F.col("production_date"))
        )
    )
    return latest_runs(candidates, ["request_id", *RUN_KEY])


def resolve_requests(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add each request's ``status``, release date, run date and counts for the runs it selects."""
    validated_requests = validate_requests(requests)
    # Dates have low cardinality within a request, so collect_set replaces two more distinct aggregations.
    job_counts = (
        join_requests_to_runs(validated_requests, metadata)
        .groupBy(
            "request_id",
            "job_id",
            "report_date",
            utc_date(F.col("run_at")).alias("run_date"),
        )
        .agg(F.count("*").alias("n_tasks"))
    )
    request_stats = job_counts.groupBy("request_id").agg(
        F.sum("n_tasks").alias("n_tasks"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.size(F.collect_set("report_date")).cast("bigint").alias("n_report_dates"),
        F.size(F.collect_set("run_date")).cast("bigint").alias("n_run_dates"),
        F.min("run_date").alias("run_date"),
    )
    resolved = validated_requests.join(request_stats, "request_id", "left").fillna(
        0, _COUNT_COLUMNS
    )
    status = F.coalesce("fault", F.when(F.col("n_tasks") == 0, "no_runs"), F.lit("ok"))
    return resolved.withColumn("status", status).drop("fault")


def _week_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / _WEEK_SECONDS)
