"""Incrementally update a release's trend table after reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.rules import first_matching_rule
from trendspark.operators.runs import build_job_filter, filter_by_runs
from trendspark.operators.trends import TASK_DAY_KEY, classify_growth, growth_counts
from trendspark.sources.locations import Location
from trendspark.sources.schemas import Columns
from trendspark.sources.sinks import read_output, read_outputs, save
from trendspark.sources.versions import VersionStore
from trendspark.vocabulary import SERIES_KEY, TASK_KEY

RUN_COLUMNS = dict.fromkeys([*SERIES_KEY, *TASK_KEY, "change"], "string")
PATCHED_COLUMNS = {
    "geo_value": "string",
    "disease": "string",
    "reference_date": "date",
    "job_id": "string",
    "task_id": "string",
    "p_growing": "double",
    "change": "string",
}


class PatchableTrends:
    """Trends and their source runs for one production date. Both tables are updated in one atomic commit."""

    def __init__(self, root: Location):
        self.versions = VersionStore(root)

    def runs(self) -> DataFrame:
        return self._read("runs.parquet", RUN_COLUMNS)

    def trends(self) -> DataFrame:
        """Return the current trends. ``change`` shows whether the last update kept, replaced or added each series."""
        return self._read("trends.parquet", PATCHED_COLUMNS)

    def update(self, runs: DataFrame, samples: DataFrame) -> None:
        """Update the table to match ``runs``, aggregating draws only for series with a new run."""
        previous_runs = self.runs().select(
            *SERIES_KEY, F.struct(*TASK_KEY).alias("earlier")
        )
        change_type = first_matching_rule(
            {
                "added": F.col("earlier").isNull(),
                "kept": F.col("earlier") == F.struct(*TASK_KEY),
            },
            otherwise="replaced",
        )
        classified_runs = runs.join(previous_runs, SERIES_KEY, "left").withColumn(
            "change", change_type
        )

        with self.versions.commit((self.versions.newest() or 0) + 1) as folder:
            save(classified_runs.select(*RUN_COLUMNS), folder / "runs.parquet")
            saved_runs = read_output(folder / "runs.parquet", RUN_COLUMNS)
            is_unchanged = F.col("change") == "kept"
            unchanged_trends = filter_by_runs(
                self.trends(), saved_runs.filter(is_unchanged)
            ).withColumn("change", F.lit("kept"))
            changed_runs = saved_runs.filter(~is_unchanged)
            counts = growth_counts(
                samples.filter(build_job_filter(changed_runs)), TASK_DAY_KEY
            )
            new_trends = classify_growth(counts).join(changed_runs, TASK_KEY)
            save(
                unchanged_trends.select(*PATCHED_COLUMNS).union(
                    new_trends.select(*PATCHED_COLUMNS)
                ),
                folder / "trends.parquet",
            )

    def _read(self, table: str, columns: Columns) -> DataFrame:
        latest_paths = [
            self.versions.folder(version) / table
            for version in self.versions.numbers()[-1:]
        ]
        return read_outputs(self.versions.root.spark, latest_paths, columns)
