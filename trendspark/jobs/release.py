"""Build one release: select runs, merge their output, classify trends, prepare the review, update the index."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.journal import STEPS, Journal
from trendspark.jobs.layout import LATEST, ReleaseFolder
from trendspark.jobs.merge import merge_output, publish_runs, publish_trends
from trendspark.jobs.production_index import advance_index
from trendspark.jobs.report import promote_report, publish_report
from trendspark.operators.production_index import INDEX_PREFIX
from trendspark.operators.runs import RunWindow, select_runs
from trendspark.operators.trends import TREND_COLUMNS
from trendspark.problems import DataValidationError, report
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.locations import Location
from trendspark.sources.model_store import ModelStore
from trendspark.sources.schemas import Columns
from trendspark.sources.sinks import (
    DEFAULT_ZSTD_LEVEL,
    OutputExistsError,
    read_output,
    read_outputs,
)
from trendspark.sources.small_files import read_preaggregated_rows
from trendspark.vocabulary import SERIES_KEY, TASK_KEY


@dataclass(frozen=True)
class ReleaseRequest:
    """Configuration for a release build.

    Attributes:
        name: The release's folder under the output root, usually the publication date.
        window: Only tasks that ran in this time window are considered.
        production_date: If given, only tasks of this weekly run are considered.
        overwrite: Whether outputs of an earlier build may be overwritten.
        production: Whether the release is promoted to latest and added to the production index.
        first_release: Allows a production release under a root that has no index yet.
        check_landing: Whether a task's metadata must also have landed inside the window.
        strict: Whether data quality problems fail the job instead of only being reported.
        review_report: Whether to build the review report tables, which requires the visit snapshots.
        cluster: Whether each task's merged rows must be contiguous within each output file.
    """

    name: str
    window: RunWindow
    production_date: date | None = None
    overwrite: bool = False
    production: bool = False
    first_release: bool = False
    check_landing: bool = True
    strict: bool = False
    review_report: bool = True
    cluster: bool = False

    def __post_init__(self):
        if (
            not self.name
            or "/" in self.name
            or self.name == LATEST
            or self.name.startswith((".", "_", INDEX_PREFIX))
        ):
            raise ValueError(f"{self.name!r} cannot be the folder of a release")
        if self.production and not self.overwrite:
            raise ValueError(
                "A production release replaces the latest report, so it needs overwrite"
            )

    @property
    def fingerprint(self) -> str:
        """A hash that is identical for requests that publish the same tables."""
        selection = (self.window, self.production_date, self.check_landing)
        identity = (self.name, selection, self.production, self.review_report)
        return hashlib.sha256(repr(identity).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class ReleaseOutcome:
    """The result of one job attempt. ``problems`` lists the issues that block promotion to latest."""

    release: ReleaseFolder
    steps_run: Sequence[str]
    problems: Sequence[str]
    finished: bool
    index_version: Location | None


class _ReleaseBuild:
    """One attempt of the release job. The overwrite flag is checked only once, when a new build starts."""

    def __init__(
        self,
        request: ReleaseRequest,
        store: ModelStore,
        root: Location,
        snapshots: DataFrame | None,
        today: date,
        zstd_level: int,
    ):
        self.request = request
        self.store = store
        self.snapshots = snapshots
        self.today = today
        self.zstd_level = zstd_level
        self.release = ReleaseFolder(root, request.name)
        self.index = IndexFiles(root)
        self.journal = self._open_journal()
        self.steps_run: list[str] = []
        self.problems: list[str] = []
        self.index_version: Location | None = None

    def run(self, steps: Sequence[str]) -> ReleaseOutcome:
        if (
            self.request.production
            and not self.request.first_release
            and not self.index.versions()
        ):
            raise DataValidationError(
                f"{self.release.root} has no production index; set first_release to start one"
            )

        def run_sequentially(*chain: str) -> None:
            for step in chain:
                if step in steps:
                    self._run_step(step)

        if not self.journal.has("metadata") and self._selection.isEmpty():
            self.problems.append(
                report(
                    f"No runs are selected for {self.request.name}", self.request.strict
                )
            )
        else:
            self.journal.record(self.request.fingerprint)
            run_sequentially("metadata")
            chains = [
                partial(run_sequentially, "samples", "trends"),
                partial(run_sequentially, "summaries", "report"),
            ]
            run_concurrently(self.release.root.spark, chains)
            run_sequentially("latest", "index")
        return ReleaseOutcome(
            self.release,
            self.steps_run,
            self.problems,
            self.journal.is_finished,
            self.index_version,
        )

    def _open_journal(self) -> Journal:
        """Resume the last build if it matches this request and is unfinished; otherwise start a new one."""
        last_journal = Journal.last(self.release)
        if (
            last_journal is not None
            and last_journal.has(self.request.fingerprint)
            and not last_journal.is_finished
        ):
            return last_journal
        if not self.request.overwrite and self.release.internal.children():
            raise OutputExistsError(self.release.folder)
        return Journal.new(self.release)

    def _run_step(self, step: str) -> None:
        if self.journal.has(step):
            if self.journal.is_incomplete(step):
                self.problems.append(
                    report(
                        f"The step {step} was done with input missing",
                        self.request.strict,
                    )
                )
            return
        actions = {
            "metadata": self._publish_runs,
            "samples": partial(self._merge, "samples"),
            "summaries": partial(self._merge, "summaries"),
            "trends": partial(publish_trends, self.release, overwrite=True),
            "report": self._publish_report,
            "latest": self._promote_report,
            "index": self._advance_index,
        }
        if problems := actions[step]():
            self.journal.record_incomplete(step)
            self.problems.extend(problems)
        self.journal.record(step)
        self.steps_run.append(step)

    @cached_property
    def _selection(self) -> DataFrame:
        request = self.request
        metadata = self.store.metadata(
            request.window if request.check_landing else None, request.strict
        )
        return materialize(
            select_runs(
                metadata, request.window, request.production_date, request.check_landing
            )
        )

    @property
    def _published_runs(self) -> DataFrame:
        return read_output(
            self.release.metadata,
            {"job_id": "string", "task_id": "string", "run_at": "timestamp"},
        )

    def _publish_runs(self) -> None:
        publish_runs(
            self._selection, self.release, overwrite=True, layout=self.store.layout.path
        )

    def _merge(self, kind: str) -> list[str]:
        options = {
            "strict": self.request.strict,
            "zstd_level": self.zstd_level,
            "cluster": self.request.cluster,
        }
        return merge_output(
            self.store,
            kind,
            self._published_runs,
            self.release,
            overwrite=True,
            **options,
        )

    def _publish_report(self) -> list[str]:
        if not self.request.review_report:
            return []
        return publish_report(
            self.release, self.snapshots, overwrite=True, strict=self.request.strict
        )

    def _promote_report(self) -> None:
        if not (self.request.production and self.request.review_report):
            return
        if self.problems:
            report(
                f"{self.request.name} is incomplete, so the latest report stays as it is"
            )
        else:
            promote_report(self.release)

    def _advance_index(self) -> None:
        if not self.request.production:
            return
        if self.journal.lacks_output:
            report(
                f"{self.request.name} lacks model output, so the production index stays as it is"
            )
        else:
            # Name the version after the build so that a retry right after the write does not add a duplicate.
            self.index_version = advance_index(
                self.index, self._published_runs, self.today, self.journal.build_name
            )


def run_release(
    request: ReleaseRequest,
    store: ModelStore,
    root: Location,
    snapshots: DataFrame | None = None,
    today: date | None = None,
    stop_after: str = STEPS[-1],
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> ReleaseOutcome:
    """Build a release under ``root``, or resume an unfinished build of an equivalent request.

    A failed write raises. The index is updated last, and only if every selected task produced its output,
    so it never points at a broken release. The latest report is also left unchanged if either of the two snapshots
    is missing. Nothing is published if no runs are selected.

    Args:
        request: The release configuration.
        store: The model output store.
        root: The output root, which holds all releases and the production index.
        snapshots: The visit snapshots. Required unless ``review_report`` is disabled.
        today: Determines which Friday the index records. Defaults to the current UTC date.
        stop_after: One of ``STEPS``. Rerunning the job resumes after this step.
        zstd_level: The compression level of the merged samples and summaries, from 1 to 22.
    """
    if request.review_report and snapshots is None:
        raise ValueError(
            "The review report needs the visit snapshots; give them or ask for no report"
        )
    steps = STEPS[: STEPS.index(stop_after) + 1]
    today = today or datetime.now(timezone.utc).date()
    return _ReleaseBuild(request, store, root, snapshots, today, zstd_level).run(steps)


def read_trends(release: ReleaseFolder) -> DataFrame:
    """Read a release's trend table, or return an empty DataFrame if it has not been published."""
    return _read_if_published(release.trends, TREND_COLUMNS)


def release_inventory(release: ReleaseFolder) -> DataFrame:
    """Count the rows per run in a release's published tables, for reconciliation against the model store."""

    def count_rows(table: Location, keys: list[str], count_col: str) -> DataFrame:
        partial_counts = read_preaggregated_rows(table, dict.fromkeys(keys, "string"))
        return partial_counts.groupBy(*keys).agg(F.sum("n_rows").alias(count_col))

    inventory = (
        count_rows(release.metadata, [*TASK_KEY, *SERIES_KEY], "n_metadata")
        .join(count_rows(release.samples, TASK_KEY, "n_samples"), TASK_KEY, "left")
        .join(count_rows(release.summaries, TASK_KEY, "n_summaries"), TASK_KEY, "left")
        .join(
            count_rows(release.trends, SERIES_KEY, "n_trend_rows"), SERIES_KEY, "left"
        )
    )
    return inventory.fillna(0).select(
        *TASK_KEY, *SERIES_KEY, "n_metadata", "n_samples", "n_summaries", "n_trend_rows"
    )


def describe_release(outcome: ReleaseOutcome, release_date: date) -> DataFrame:
    """Return each published run with its row counts, daily ``p_growing`` and the run date that the build indexed."""
    release = outcome.release
    run_columns = {
        **dict.fromkeys([*TASK_KEY, "model"], "string"),
        "run_at": "timestamp",
    }
    runs = _read_if_published(release.metadata, run_columns)
    indexed_run_date = F.lit(None).cast("date")
    if outcome.index_version is not None:
        index = IndexFiles(release.root).read(outcome.index_version)
        indexed_run_date = (
            index.filter(F.col("release_date") == release_date)
            .agg(F.max("run_date"))
            .scalar()
        )
    columns = [
        *TASK_KEY,
        *SERIES_KEY,
        "model",
        "run_at",
        "n_samples",
        "n_summaries",
        "reference_date",
        "p_growing",
    ]
    run_details = (
        release_inventory(release)
        .join(runs, TASK_KEY)
        .join(read_trends(release), SERIES_KEY, "left")
    )
    return run_details.select(*columns, indexed_run_date.alias("indexed_run_date"))


def _read_if_published(table: Location, columns: Columns) -> DataFrame:
    return read_outputs(table.spark, [table] if table.exists() else [], columns)
