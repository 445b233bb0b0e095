"""Weekly release schedule and shared helpers for release queries."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from trendspark.jobs.release import ReleaseRequest
from trendspark.operators.production_index import current_index
from trendspark.operators.runs import (
    RunWindow,
    filter_by_production_date,
    build_job_filter,
    select_runs,
)
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.locations import Location, resolve_output_folder
from trendspark.sources.tables import TableReader


@dataclass(frozen=True)
class ReleaseWeek:
    """Schedule for one weekly release. The model runs on the production date (a Wednesday) using that day's snapshot.
    Reruns are accepted until the start of the release date, and the release is built the day before.
    """

    production_date: date
    days_to_release: int = 2

    @property
    def report_date(self) -> date:
        return self.production_date

    @property
    def release_date(self) -> date:
        return self.production_date + timedelta(days=self.days_to_release)

    @property
    def build_date(self) -> date:
        return self.release_date - timedelta(days=1)

    @property
    def release_name(self) -> str:
        return self.release_date.isoformat()

    @property
    def window(self) -> RunWindow:
        return RunWindow(
            datetime.combine(self.production_date, time()),
            datetime.combine(self.release_date, time()),
        )

    def earlier(self, weeks: int) -> "ReleaseWeek":
        return ReleaseWeek(
            self.production_date - timedelta(weeks=weeks), self.days_to_release
        )


DEFAULT_WEEK = ReleaseWeek(date(2025, 1, 29))


class WeekTables(TableReader):
    """Input tables for queries on a single release week.

    ``samples`` and ``summaries`` include all rows for the week's ``runs``; most other rows are pruned at scan time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, week: ReleaseWeek):
        super().__init__(spark, data_dir)
        self.week = week

    @cached_property
    def runs(self) -> DataFrame:
        return select_runs(self.metadata, self.week.window, self.week.production_date)

    @property
    def samples(self) -> DataFrame:
        return super().samples.filter(self._in_weeks_jobs)

    @property
    def summaries(self) -> DataFrame:
        return super().summaries.filter(self._in_weeks_jobs)

    @cached_property
    def _in_weeks_jobs(self) -> Column:
        return build_job_filter(
            filter_by_production_date(self.metadata, self.week.production_date)
        )


def build_production_request(week: ReleaseWeek, **options: bool) -> ReleaseRequest:
    """Build the production release request for the given week."""
    flags = {"overwrite": True, "production": True, **options}
    return ReleaseRequest(week.release_name, week.window, week.production_date, **flags)


def init_output_root(tables: TableReader, output_root: str | None = None) -> Location:
    """The output root. One that has no production index yet takes over the newest archived version."""
    root = resolve_output_folder(tables.spark, output_root, "release")
    IndexFiles(root).adopt(current_index(tables.index_versions))
    return root
