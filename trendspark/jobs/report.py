"""Publish the tables behind the anomaly report, one folder per disease.

Each report is written as an immutable version. Readers resolve it through a pointer, either in the release or in the
``latest`` folder. A pointer is updated only after all tables are written, and switches them all atomically.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.times import (
    date_literal,
    release_friday,
    format_file_timestamp,
)
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.layout import LATEST, ReleaseFolder, dated_name, report_table
from trendspark.operators import review
from trendspark.operators.charts import DOCUMENT_COLUMNS, build_panel_documents
from trendspark.operators.runs import filter_by_production_date, resolve_report_date
from trendspark.operators.snapshots import (
    CURRENT_COUNT_COL,
    PREVIOUS_COUNT_COL,
    filter_snapshot,
    get_previous_week_date,
)
from trendspark.operators.summaries import (
    COUNT_VARIABLES,
    ESTIMATED_COUNTS,
    is_variable,
    pivot_summaries,
    sort_wide_summaries,
)
from trendspark.problems import DataValidationError, report
from trendspark.sources.locations import Location, sanitize_path_segment
from trendspark.sources.pointer import VersionedPointer
from trendspark.sources.sinks import (
    OutputExistsError,
    PublishResult,
    publish,
    publish_partitions,
    read_output,
    read_outputs,
)
from trendspark.vocabulary import DISEASES, NATIONAL_GEO_VALUE, RT, SERIES_KEY, TASK_KEY

_SERIES = {"geo_value": "string", "disease": "string"}
_DAY = {"reference_date": "date", **_SERIES}
_ESTIMATE = {"value": "double", "_lower": "double", "_upper": "double"}

REPORT_TABLES = {
    "runs": {
        **_SERIES,
        "production_date": "date",
        **dict.fromkeys(TASK_KEY, "string"),
        "run_at": "timestamp",
        "last_rt_date": "date",
    },
    "observations": {
        **_DAY,
        "is_total": "boolean",
        "time": "int",
        CURRENT_COUNT_COL: "bigint",
        PREVIOUS_COUNT_COL: "bigint",
        **dict.fromkeys(COUNT_VARIABLES, "double"),
    },
    "intervals": {
        "time": "int",
        **_DAY,
        "_width": "double",
        **{
            f"{bound}_{name}": "double"
            for name in ESTIMATED_COUNTS
            for bound in ("_lower", "_upper")
        },
    },
    "ribbons": {
        **_SERIES,
        "label": "string",
        "position": "int",
        "x": "date",
        "y": "double",
    },
    "rt_panels": {
        **dict.fromkeys(["panel_geo", "disease", "geo_value"], "string"),
        "reference_date": "date",
        "label": "string",
        "draw_order": "int",
        **_ESTIMATE,
    },
    "panels": {
        **dict.fromkeys(["disease", "geo_value", "title"], "string"),
        "n_rt_rows": "bigint",
        "n_observed_days": "bigint",
    },
}
RT_REVIEW = "rt_summaries"

_COLUMNS = {
    **REPORT_TABLES,
    RT_REVIEW: {"production_date": "date", **_DAY, **_ESTIMATE, "_width": "double"},
}
_BY_PLACE_AND_DATE = ["geo_value", "reference_date"]
_ORDERS = {
    "ribbons": ["geo_value", "label", "position"],
    "rt_panels": review.NATIONAL_FIRST_ORDER,
    "panels": ["geo_value"],
    "runs": ["geo_value", "production_date"],
}
_POINTER = "current"


class PublishedReport:
    """A point-in-time view of a release's report folder or of the latest folder.

    All tables read through one instance are mutually consistent, regardless of concurrent publishes.

    Attributes:
        entries: Maps each disease to its ``release``, its ``report_date`` and the ``folder`` of its tables.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.entries = VersionedPointer(folder / _POINTER).read()

    def table(self, name: str, diseases: Sequence[str] = DISEASES) -> DataFrame:
        """Read one of the :data:`REPORT_TABLES`, skipping diseases that have no report."""
        folders = [
            self.folder / self.entries[disease]["folder"]
            for disease in diseases
            if disease in self.entries
        ]
        return read_outputs(
            self.folder.spark,
            [folder / f"{name}.parquet" for folder in folders],
            REPORT_TABLES[name],
        )


def publish_report(
    release: ReleaseFolder,
    snapshots: DataFrame,
    report_date: date | None = None,
    diseases: Sequence[str] = DISEASES,
    overwrite: bool = False,
    strict: bool = False,
) -> list[str]:
    """Write the report tables from a release's merged summaries and two snapshots a week apart.

    Returns a problem message for each missing snapshot. The report date defaults to that of the release's runs.
    In ``strict`` mode, multiple report dates among the runs or a missing snapshot raise an error.
    If a write fails, the release keeps its previous report, if any.
    """
    if not overwrite and PublishedReport(release.report).entries.keys() & diseases:
        raise OutputExistsError(release.report)
    runs = read_output(
        release.metadata, {**REPORT_TABLES["runs"], "report_date": "date"}
    ).drop("last_rt_date")
    default_date = resolve_report_date(runs, strict)
    report_date = report_date or default_date
    by_date = {
        day: filter_snapshot(snapshots, day)
        for day in (get_previous_week_date(report_date), report_date)
    }
    problems = [
        report(f"There is no snapshot of {day}", strict)
        for day, df in by_date.items()
        if df.isEmpty()
    ]

    previous, current = by_date.values()
    inputs = review.ReviewInputs(
        read_output(release.summaries), current, previous, report_date
    )
    version_dir = release.report / format_file_timestamp()
    with release.report.staging() as staging_dir:
        _write_tables(inputs, runs, staging_dir, diseases)
        staging_dir.claim(version_dir)
    metadata = {"release": release.name, "report_date": report_date.isoformat()}
    entries = {
        disease: {
            **metadata,
            "folder": f"{version_dir.name}/{sanitize_path_segment(disease)}",
        }
        for disease in diseases
    }
    VersionedPointer(release.report / _POINTER).update(
        lambda existing: existing | entries
    )
    return problems


def export_charts(
    inputs: review.ReviewInputs,
    release: ReleaseFolder,
    diseases: Sequence[str] = DISEASES,
) -> DataFrame:
    """Write sorted wide summaries and one JSON document per panel, ordered by location; read the documents back."""
    documents = build_panel_documents(inputs, diseases)
    options = {"order_by": ["panel_geo"], "overwrite": True, "even_if_empty": diseases}
    run_concurrently(
        release.root.spark,
        [
            lambda: publish(
                sort_wide_summaries(pivot_summaries(inputs.summaries)),
                release.wide_summaries,
                overwrite=True,
            ),
            lambda: publish_partitions(
                documents, "disease", release.report, release.charts, **options
            ),
        ],
    )
    return read_outputs(
        release.root.spark, map(release.charts, diseases), DOCUMENT_COLUMNS
    )


def promote_report(release: ReleaseFolder, even_if_older: bool = False) -> list[str]:
    """Point the ``latest`` folder at a release's report, and return the diseases that now resolve to it.

    No data is copied. Diseases with a later report date are skipped, so a slow release cannot replace a newer one.
    To roll back a bad release, promote the previous one with ``even_if_older``.
    """
    relative_path = ".." + release.report.uri.removeprefix(release.root.uri)
    updates = PublishedReport(release.report).entries
    updates = {
        disease: entry | {"folder": f"{relative_path}/{entry['folder']}"}
        for disease, entry in updates.items()
    }
    if not updates:
        raise DataValidationError(f"{release.name} has no report")

    def upsert_entries(current: dict) -> dict:
        stale = [
            name
            for name in current.keys() & updates
            if current[name]["report_date"] > updates[name]["report_date"]
        ]
        return current | {
            disease: entry
            for disease, entry in updates.items()
            if even_if_older or disease not in stale
        }

    latest = VersionedPointer(release.root / LATEST / _POINTER).update(upsert_entries)
    promoted = [disease for disease in updates if latest[disease] == updates[disease]]
    for disease in updates.keys() - promoted:
        report(
            f"The latest report on {disease} stays that of {latest[disease]['release']}, which is newer"
        )
    return promoted


def report_overview(published: PublishedReport, index: DataFrame) -> DataFrame:
    """Return one row per run in a report, with its series' ``visits`` over the review period and its indexed run date.

    National visits are the sum over all locations. ``indexed_run_date`` is null if the release is not in ``index``.
    """
    observations = published.table("observations").filter(
        F.col("is_total") == (F.col("geo_value") == NATIONAL_GEO_VALUE)
    )
    # Deduplicate, because a date appears once for each ``time`` index that the model assigned to it.
    daily_counts = observations.select(*_DAY, CURRENT_COUNT_COL).distinct()
    visits = daily_counts.groupBy(*SERIES_KEY).agg(
        F.sum(CURRENT_COUNT_COL).alias("visits")
    )
    indexed_dates = index.groupBy("release_date").agg(
        F.min("run_date").alias("indexed_run_date")
    )
    return (
        published.table("runs")
        .join(visits, SERIES_KEY, "left")
        .join(
            indexed_dates,
            release_friday(F.col("production_date")) == F.col("release_date"),
            "left",
        )
        .fillna({"visits": 0})
        .select(
            "disease",
            "geo_value",
            "production_date",
            *TASK_KEY,
            "last_rt_date",
            "visits",
            "indexed_run_date",
        )
    )


def publish_rt_review(
    rt_rows: DataFrame,
    root: Location,
    production_date: date,
    diseases: Sequence[str],
    overwrite: bool,
) -> PublishResult:
    """Write one week's Rt summaries per disease to its release and to the latest folder.

    Without ``overwrite``, existing tables are reported and skipped, and the others are still written.
    A disease without rows is not published. Returns the publish result for the latest folder.
    """
    weekly_rt = filter_by_production_date(rt_rows, production_date)
    write = partial(
        _publish_table,
        weekly_rt,
        table=RT_REVIEW,
        diseases=diseases,
        overwrite=overwrite,
        skip_existing=True,
    )
    write(ReleaseFolder(root, dated_name(production_date)).report)
    return write(root / LATEST)


def read_report_table(
    folder: Location, table: str, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Read a table from a release's report folder or from the latest folder, for the diseases that have it.

    For consistent reads across several tables, use a single :class:`PublishedReport`.
    """
    if table in REPORT_TABLES:
        return PublishedReport(folder).table(table, diseases)
    outputs = [report_table(folder, table, disease) for disease in diseases]
    return read_outputs(
        folder.spark, [output for output in outputs if output.exists()], _COLUMNS[table]
    )


def _write_tables(
    inputs: review.ReviewInputs,
    runs: DataFrame,
    folder: Location,
    diseases: Sequence[str],
) -> None:
    summaries = inputs.summaries
    report_date = inputs.report_date

    def write(table: str, rows: DataFrame) -> PublishResult:
        return _publish_table(rows, folder, table, diseases, even_if_empty=diseases)

    def write_visit_tables_and_panel_list() -> None:
        written = write("observations", inputs.observations).written
        observations = read_outputs(
            folder.spark, written.values(), REPORT_TABLES["observations"]
        )
        # Charts end at the last visit date of any disease. If all diseases were written, avoid rereading the snapshot.
        all_visits = observations if {*DISEASES} <= {*diseases} else inputs.visits
        tables = {
            "intervals": review.interval_rows(pivot_summaries(summaries), all_visits),
            "ribbons": review.interval_ribbons(summaries, all_visits),
            "panels": review.build_panel_list(
                summaries, observations, report_date, diseases
            ),
        }
        run_concurrently(
            folder.spark,
            [partial(write, table, rows) for table, rows in tables.items()],
        )

    def write_rt_panels() -> None:
        write(
            "rt_panels",
            review.rt_chart_series(
                review.rt_with_national(summaries, report_date, diseases)
            ),
        )

    def write_runs() -> None:
        rt_estimates = summaries.filter(
            is_variable(RT) & (F.col("reference_date") <= date_literal(report_date))
        )
        last_rt_dates = rt_estimates.groupBy(*TASK_KEY).agg(
            F.max("reference_date").alias("last_rt_date")
        )
        write("runs", runs.join(last_rt_dates, TASK_KEY, "left"))

    run_concurrently(
        folder.spark, [write_visit_tables_and_panel_list, write_runs, write_rt_panels]
    )


def _publish_table(
    rows: DataFrame, folder: Location, table: str, diseases: Sequence[str], **options
) -> PublishResult:
    typed = rows.select(
        *[F.col(name).cast(dtype) for name, dtype in _COLUMNS[table].items()]
    )
    sort_keys = _ORDERS.get(table, _BY_PLACE_AND_DATE)
    get_target = partial(report_table, folder, table)
    return publish_partitions(
        typed,
        "disease",
        folder,
        get_target,
        order_by=sort_keys,
        only=diseases,
        **options,
    )
