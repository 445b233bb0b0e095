"""Select the model runs that make up a release."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.labels import artifact_path
from trendspark.functions.rules import first_matching_rule
from trendspark.functions.times import as_utc, date_literal, parse_run_at, utc_date
from trendspark.operators.asof import asof_join
from trendspark.operators.joins import prepare_lookup
from trendspark.problems import report
from trendspark.settings import MAX_LISTED_JOBS
from trendspark.vocabulary import RUN_KEY, SERIES_KEY, TASK_KEY

Layout = Callable[[Column, str, Column], Column]


@dataclass(frozen=True)
class RunWindow:
    """A time range with inclusive bounds. Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self):
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    def holds(self, column: str) -> Column:
        return F.col(column).between(F.lit(self.start), F.lit(self.end))


def with_run_timestamp(metadata: DataFrame) -> DataFrame:
    """Parse ``run_at`` into a timestamp. Unparseable values become null."""
    if dict(metadata.dtypes)["run_at"] == "timestamp":
        return metadata
    return metadata.withColumn("run_at", parse_run_at(F.col("run_at")))


def deduplicate_tasks(metadata: DataFrame) -> DataFrame:
    """Keep one row per task. Metadata documents with the same task key are duplicates."""
    return metadata.dropDuplicates(TASK_KEY)


def filter_runs_in_window(
    metadata: DataFrame, window: RunWindow, check_landing: bool = True
) -> DataFrame:
    """Keep the tasks whose run time and metadata file creation time are both within the window.

    Disable ``check_landing`` for a copied store, since copying resets file timestamps.
    """
    candidates = (
        metadata.filter(window.holds("created_at")) if check_landing else metadata
    )
    return with_run_timestamp(candidates).filter(window.holds("run_at"))


def filter_by_production_date(
    runs: DataFrame, production_date: date | None = None
) -> DataFrame:
    """Filter runs by production date, or return all runs if no date is given."""
    return (
        runs
        if production_date is None
        else runs.filter(F.col("production_date") == date_literal(production_date))
    )


def latest_runs(runs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return the full row of the latest run per key, breaking ties by greatest job_id, then task_id.

    Spark keeps only each partition's top row per key before the shuffle, so frequent reruns do not cause skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        F.desc("run_at"), F.desc("job_id"), F.desc("task_id")
    )
    return (
        runs.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def select_runs(
    metadata: DataFrame,
    window: RunWindow,
    production_date: date | None = None,
    check_landing: bool = True,
) -> DataFrame:
    """Select the runs for a release. The window is applied first, so newer runs outside it are ignored."""
    return latest_runs(
        filter_by_production_date(
            filter_runs_in_window(metadata, window, check_landing), production_date
        )
    )


def get_latest_weekly_runs(metadata: DataFrame) -> DataFrame:
    """Return the latest run per series and production date, including late-arriving runs.

    Test runs have no production date and are excluded.
    """
    runs = with_run_timestamp(metadata)
    return latest_runs(
        runs.filter(F.col("production_date").isNotNull() & F.col("run_at").isNotNull())
    )


def with_artifact_paths(runs: DataFrame, layout: Layout = artifact_path) -> DataFrame:
    """Add each run's artifact paths, derived from ``layout``. Paths recorded in the metadata are not trusted."""
    job_id = F.col("job_id")
    task_id = F.col("task_id")
    return runs.withColumns(
        {
            "blob_samples_path": layout(job_id, "samples", task_id),
            "blob_summaries_path": layout(job_id, "summaries", task_id),
        }
    )


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter samples or summaries to the given runs with a semi join, preserving duplicate rows."""
    return df.join(runs.select(*TASK_KEY), TASK_KEY, "left_semi")


def sort_partitions_by_task(df: DataFrame) -> DataFrame:
    """Sort rows by task key within each partition. A global sort of draws is not worth the cost."""
    return df.sortWithinPartitions(*TASK_KEY)


def build_job_filter(runs: DataFrame) -> Column:
    """Build a ``job_id`` predicate that matches every row of these runs and lets a scan skip other weeks' data.

    Unlike a join, an IN list of job ids enables partition pruning and Parquet predicate pushdown. If there are
    too many jobs to list, it falls back to a range predicate on their ids.
    """
    limit = MAX_LISTED_JOBS.of(runs.sparkSession)
    job_ids = [row.job_id for row in get_job_ids(runs).take(limit + 1)]
    if len(job_ids) <= limit:
        return F.col("job_id").isin(job_ids)
    return F.col("job_id").between(*runs.agg(F.min("job_id"), F.max("job_id")).first())


def build_run_lookup(runs: DataFrame) -> DataFrame:
    """Build a lookup of task and run keys for joining to raw draws, which are skewed toward national tasks."""
    return prepare_lookup(runs.select(*TASK_KEY, *RUN_KEY))


def join_run_metadata(df: DataFrame, runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner-join to the runs, taking production date, location, disease and ``extra_cols`` from their metadata."""
    run_metadata = runs.select(*TASK_KEY, *RUN_KEY, *extra_cols)
    return df.drop(*RUN_KEY, *extra_cols).join(run_metadata, TASK_KEY)


def get_job_ids(runs: DataFrame) -> DataFrame:
    """Return the distinct job ids of the runs."""
    return runs.select("job_id").distinct()


def run_date(runs: DataFrame) -> DataFrame:
    """Return a single row with the earliest UTC run date (null if no runs) and the number of distinct run dates."""
    utc_run_date = utc_date(F.col("run_at"))
    return runs.agg(
        F.min(utc_run_date).alias("run_date"),
        F.count_distinct(utc_run_date).alias("n_run_dates"),
    )


def report_dates(runs: DataFrame) -> DataFrame:
    """Count tasks per report date, which identifies the snapshot a run was fitted to."""
    return runs.groupBy("report_date").agg(F.count("*").alias("n_tasks"))


def resolve_report_date(runs: DataFrame, strict: bool = True) -> date | None:
    """Return the report date shared by all runs. Unless ``strict``, warn and use the most frequent if they differ."""
    top_dates = (
        report_dates(runs).orderBy(F.desc("n_tasks"), F.desc("report_date")).take(2)
    )
    if len(top_dates) != 1:
        found_dates = " and ".join(str(row.report_date) for row in top_dates) or "none"
        report(f"The runs must share one report date, but have {found_dates}", strict)
    return top_dates[0].report_date if top_dates else None


def audit_selection(
    metadata: DataFrame, window: RunWindow, production_date: date
) -> DataFrame:
    """Report why each task was included in or excluded from a release, and which task was selected for its series."""
    selected_runs = select_runs(metadata, window, production_date).select(
        *SERIES_KEY,
        F.col("job_id").alias("winner_job_id"),
        F.col("task_id").alias("winner_task_id"),
    )
    is_selected = (F.col("job_id") == F.col("winner_job_id")) & (
        F.col("task_id") == F.col("winner_task_id")
    )
    status = first_matching_rule(
        {
            "bad_run_at": F.col("run_at").isNull(),
            "outside_window": ~window.holds("run_at"),
            "file_outside_window": ~window.holds("created_at"),
            "other_production_date": ~F.col("production_date").eqNullSafe(
                production_date
            ),
            "selected": is_selected,
        },
        otherwise="superseded",
    )
    tasks = with_run_timestamp(deduplicate_tasks(metadata)).join(
        selected_runs, SERIES_KEY, "left"
    )
    return tasks.select(
        *TASK_KEY,
        "disease",
        "geo_value",
        status.alias("fate"),
        "winner_job_id",
        "winner_task_id",
    )


def match_exclusions_to_runs(exclusions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Match each distinct exclusion to the latest run for its series and production date as of ``decided_at``.

    ``is_outdated`` is true if a later run has superseded the matched one, so the exclusion now applies to an unreviewed
    fit. The run columns and the flag are null if no run existed yet or the exclusion does not identify a series.
    """
    decisions = exclusions.select(*RUN_KEY, "decided_at").distinct()
    runs = with_run_timestamp(metadata).select(*RUN_KEY, *TASK_KEY, "run_at")
    last_run_times = runs.groupBy(*RUN_KEY).agg(F.max("run_at").alias("last_run_at"))
    matched = asof_join(decisions, runs, "decided_at", "run_at", by=RUN_KEY).join(
        last_run_times, RUN_KEY, "left"
    )
    return matched.withColumn(
        "is_outdated", F.col("run_at") < F.col("last_run_at")
    ).drop("last_run_at")
