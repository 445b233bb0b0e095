"""Build a release, publish its public files, follow arriving files, look after a store, or run a named query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs.archive import compact_store, consolidate_archive
from trendspark.jobs.archive_audit import DIFFERS, UNREADABLE, audit_archive
from trendspark.jobs.journal import STEPS
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.metadata_table import publish_metadata_table
from trendspark.jobs.provenance import OUTDATED_FINDINGS, list_releases, trace_sources
from trendspark.jobs.public_files import publish_public_files
from trendspark.jobs.release import ReleaseRequest, run_release
from trendspark.jobs.report import promote_report
from trendspark.operators.runs import RunWindow
from trendspark.plans.catalog import QUERIES
from trendspark.plans.week import ReleaseWeek
from trendspark.problems import DataValidationError, logger
from trendspark.session import build_session
from trendspark.sources.archive_store import ArchiveStore
from trendspark.sources.exclusion_files import read_exclusions
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.manifest import BatchSize
from trendspark.sources.model_store import FileStore, TableStore
from trendspark.sources.schemas import TABLES
from trendspark.sources.sinks import DEFAULT_ZSTD_LEVEL, OutputExistsError, publish
from trendspark.sources.snapshot_files import read_snapshots
from trendspark.sources.store_catalog import ListingSchedule, StoreCatalog
from trendspark.sources.store_layouts import LAYOUTS
from trendspark.sources.tables import TableReader
from trendspark.streaming.counts import CurrentCounts, RevisionAlerts
from trendspark.streaming.maintained import read_parquet_stream
from trendspark.streaming.runs import JobReadiness, LatestRuns, LiveTrends, RunSessions

STREAMS = {
    "latest_runs": LatestRuns,
    "live_trends": LiveTrends,
    "run_bursts": RunSessions,
    "job_readiness": JobReadiness,
    "current_counts": CurrentCounts,
    "revision_alerts": RevisionAlerts,
}


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the input data is invalid or an output already exists."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if arguments.command is None:
        print(
            "\n\n".join(
                f"{name}\n{indent(inspect.getdoc(query), '    ')}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    try:
        return arguments.command(spark or build_session(), arguments) or 0
    except UsageError as error:
        parser.error(str(error))
    except (DataValidationError, OutputExistsError) as error:
        logger.error(error)
        return 1


def _cmd_release(spark: SparkSession, arguments: argparse.Namespace) -> int:
    try:
        request = ReleaseRequest(
            name=arguments.name,
            window=RunWindow(arguments.min_runat, arguments.max_runat),
            production_date=arguments.production_date,
            overwrite=arguments.overwrite,
            production=arguments.production,
            first_release=arguments.first_release,
            check_landing=not arguments.ignore_landing_time,
            strict=arguments.strict,
            review_report=not arguments.no_report,
            cluster=arguments.cluster,
        )
    except ValueError as error:
        raise UsageError(error) from error
    if arguments.tables:
        tables = TableReader(spark, arguments.tables)
        store = TableStore(tables)
        snapshots = tables.snapshots
    elif arguments.archive:
        store = ArchiveStore(
            Location(spark, arguments.archive), LAYOUTS[arguments.layout]
        )
        snapshots = None
    else:
        store = _build_file_store(spark, arguments)
        snapshots = None
    if arguments.snapshots:
        snapshots = read_snapshots(Location(spark, arguments.snapshots))
    if snapshots is None and request.review_report:
        raise UsageError(
            "The review report needs --snapshots; pass --no-report to do without it"
        )
    root = Location(spark, arguments.output_root)
    result = run_release(
        request,
        store,
        root,
        snapshots,
        arguments.today,
        arguments.stop_after,
        arguments.zstd_level,
    )
    print(f"{result.release.folder}: ran {', '.join(result.steps_run) or 'nothing'}")
    return 1 if result.problems else 0


def _cmd_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    exclusions = read_exclusions(Location(spark, arguments.exclusions))
    publish_public_files(
        ReleaseFolder(Location(spark, arguments.output_root), arguments.name),
        exclusions,
    )


def _cmd_promote(spark: SparkSession, arguments: argparse.Namespace) -> None:
    release = ReleaseFolder(Location(spark, arguments.output_root), arguments.name)
    print(
        f"The latest report shows {release.name} for {', '.join(promote_report(release, even_if_older=True))}"
    )


def _cmd_trace(spark: SparkSession, arguments: argparse.Namespace) -> int:
    releases = {
        release.name: release
        for release in list_releases(Location(spark, arguments.output_root))
    }
    if unknown := sorted({*arguments.names} - releases.keys()):
        raise DataValidationError(
            f"There is no release {unknown[0]} under {arguments.output_root}"
        )
    selected = [
        release
        for name, release in releases.items()
        if name in arguments.names or not arguments.names
    ]
    findings = trace_sources(
        selected, FileStore(Location(spark, arguments.model_output))
    )
    publish(
        findings.orderBy("release", "finding", "source_path"),
        Location(spark, arguments.save),
    )
    outdated = sorted(
        findings.filter(findings["finding"].isin(*OUTDATED_FINDINGS))
        .groupBy("release")
        .count()
        .collect()
    )
    print(
        "Outdated files:",
        ", ".join(f"{n_files} in {name}" for name, n_files in outdated) or "none",
    )
    return 1 if outdated else 0


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    archive = Location(spark, arguments.archive)
    result = compact_store(
        _build_file_store(spark, arguments), archive, arguments.zstd_level
    )
    print(
        "Archived files:",
        ", ".join(
            f"{n_files} of {kind}" for kind, n_files in result.n_archived.items()
        ),
    )
    if arguments.consolidate:
        print(
            sum(consolidate_archive(archive, zstd_level=arguments.zstd_level).values()),
            "segments fewer",
        )
    return 1 if result.problems else 0


def _cmd_audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    findings = audit_archive(
        _build_file_store(spark, arguments), Location(spark, arguments.archive)
    )
    publish(findings.orderBy("finding", "source_path"), Location(spark, arguments.save))
    counts = dict(sorted(findings.groupBy("finding").count().collect()))
    print(
        "Files:",
        ", ".join(f"{n_files} {finding}" for finding, n_files in counts.items())
        or "none",
    )
    return 1 if counts.keys() & {DIFFERS, UNREADABLE} else 0


def _cmd_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.turns < 1:
        raise UsageError("--turns must be at least 1")
    active_since = datetime.now(timezone.utc) - timedelta(days=arguments.active_days)
    schedule = (
        ListingSchedule(active_since, arguments.turns) if arguments.turns > 1 else None
    )
    result = StoreCatalog(Location(spark, arguments.catalog)).refresh(
        Location(spark, arguments.model_output), schedule
    )
    print(
        f"Refresh {result.number}: {result.n_added} added, {result.n_changed} changed, {result.n_removed} removed"
    )


def _cmd_census(spark: SparkSession, arguments: argparse.Namespace) -> None:
    columns = _build_file_store(spark, arguments).stored_columns()
    publish(
        columns.orderBy("kind", "column", "job_id"), Location(spark, arguments.save)
    )


def _metadata(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with scratch_folder(spark) as scratch:
        files = materialize_in(
            scratch, _build_file_store(spark, arguments).read_documents(scratch)
        )
        publish_metadata_table(
            files, Location(spark, arguments.output), arguments.overwrite
        ).printSchema()


def _build_file_store(spark: SparkSession, arguments: argparse.Namespace) -> FileStore:
    if arguments.no_refresh and not arguments.catalog:
        raise UsageError("--no-refresh needs a --catalog")
    if arguments.batch_files < 1:
        raise UsageError("--batch-files must be at least 1")
    catalog = (
        StoreCatalog(Location(spark, arguments.catalog)) if arguments.catalog else None
    )
    root = Location(spark, arguments.model_output)
    layout = LAYOUTS[arguments.layout]
    return FileStore(
        root,
        layout,
        BatchSize(arguments.batch_files),
        catalog,
        refresh=not arguments.no_refresh,
    )


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.table](
        Location(spark, arguments.output_root) / arguments.table
    )
    streams = [
        read_parquet_stream(Location(spark, arguments.inbox) / name, TABLES[name])
        for name in job.inputs
    ]
    job.run(*streams, every=arguments.every)


def _cmd_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        "week": arguments.production_date and ReleaseWeek(arguments.production_date),
        "output_root": arguments.output_root,
    }
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(
            f"{arguments.name} takes no {' or '.join(sorted(unsupported))}"
        )
    result: DataFrame = query(spark, arguments.tables, **query_kwargs)
    if arguments.save:
        publish(result, Location(spark, arguments.save))
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_store_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--layout",
            choices=LAYOUTS,
            default="plain",
            help="where the files lie under that root",
        )
        subparser.add_argument(
            "--catalog",
            help="folder of the store's catalogue, which is refreshed and then used",
        )
        subparser.add_argument(
            "--no-refresh",
            action="store_true",
            help="trust the catalogue and do not list the store",
        )
        subparser.add_argument(
            "--batch-files",
            type=int,
            default=BatchSize.n_files,
            help="files to read at a time",
        )

    release = add_command(
        "release",
        _cmd_release,
        "Build a release for review, or finish one that stopped.",
    )
    release.add_argument(
        "name", help="the release's folder, usually the day of publication"
    )
    release.add_argument(
        "min_runat",
        type=datetime.fromisoformat,
        help="start of the run window, UTC by default",
    )
    release.add_argument(
        "max_runat", type=datetime.fromisoformat, help="end of the run window, included"
    )
    source = release.add_mutually_exclusive_group(required=True)
    source.add_argument("--model-output", help="root of the model's per-task files")
    source.add_argument("--tables", help="folder of input tables")
    source.add_argument(
        "--archive", help="folder of the archive that the compact command made"
    )
    add_store_options(release)
    release.add_argument(
        "--no-report", action="store_true", help="leave out the review report"
    )
    release.add_argument(
        "--cluster",
        action="store_true",
        help="sort the merged rows of each file by task",
    )
    release.add_argument(
        "--snapshots",
        help="root that holds gold/<date>.parquet; needed for the review report",
    )
    release.add_argument(
        "--output-root",
        required=True,
        help="root of all releases and the production index",
    )
    release.add_argument(
        "--production-date", type=date.fromisoformat, help="take only this weekly run"
    )
    release.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the index records the next Friday from this day",
    )
    release.add_argument(
        "--overwrite",
        action="store_true",
        help="replace the outputs of an earlier build",
    )
    release.add_argument(
        "--production",
        action="store_true",
        help="update the latest report and the index",
    )
    release.add_argument(
        "--first-release", action="store_true", help="start the index if there is none"
    )
    release.add_argument(
        "--ignore-landing-time", action="store_true", help="select by run time alone"
    )
    release.add_argument(
        "--strict",
        action="store_true",
        help="stop on flawed input instead of reporting it",
    )
    release.add_argument(
        "--stop-after", choices=STEPS, default=STEPS[-1], help="pause after this step"
    )
    release.add_argument(
        "--zstd-level",
        type=int,
        default=DEFAULT_ZSTD_LEVEL,
        help="for the merged tables, 1 to 22",
    )

    public = add_command(
        "publish",
        _cmd_publish,
        "Write a built release's CSV files, leaving out withheld series.",
    )
    public.add_argument("name", help="the release's folder")
    public.add_argument("--output-root", required=True, help="root of all releases")
    public.add_argument(
        "--exclusions",
        required=True,
        help=".csv or .parquet with geo_value, disease, production_date",
    )

    promote = add_command(
        "promote",
        _cmd_promote,
        "Make a release's report the latest one, even if a newer one is shown.",
    )
    promote.add_argument("name", help="the release's folder")
    promote.add_argument("--output-root", required=True, help="root of all releases")

    trace = add_command(
        "trace",
        _cmd_trace,
        "Tell which files of built releases have changed, gone or landed since.",
    )
    trace.add_argument("names", nargs="*", help="the releases' folders; by default all")
    trace.add_argument("--output-root", required=True, help="root of all releases")
    trace.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    trace.add_argument(
        "--save", required=True, help="a new .parquet or .csv for each file's finding"
    )

    compact = add_command(
        "compact",
        _cmd_compact,
        "Add the new and changed files of a store to one table per kind.",
    )
    compact.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    add_store_options(compact)
    compact.add_argument("--archive", required=True, help="folder for the four tables")
    compact.add_argument(
        "--zstd-level", type=int, default=DEFAULT_ZSTD_LEVEL, help="1 to 22"
    )
    compact.add_argument(
        "--consolidate",
        action="store_true",
        help="then combine the small segments of earlier runs",
    )

    audit = add_command(
        "audit",
        _cmd_audit,
        "Compare an archive with its store, and list the files that may be cleared.",
    )
    audit.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    add_store_options(audit)
    audit.add_argument("--archive", required=True, help="folder of the four tables")
    audit.add_argument(
        "--save", required=True, help="a new .parquet or .csv for each file's finding"
    )

    catalog = add_command(
        "catalog",
        _cmd_catalog,
        "Record which files of a store were added, changed or removed.",
    )
    catalog.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    catalog.add_argument(
        "--catalog", required=True, help="folder of the store's catalogue"
    )
    catalog.add_argument(
        "--turns",
        type=int,
        default=1,
        help="list a quiet job only once in this many refreshes",
    )
    catalog.add_argument(
        "--active-days",
        type=float,
        default=14,
        help="a job is quiet this long after its last file",
    )

    census = add_command(
        "census",
        _cmd_census,
        "List the columns and types of each job's files, from their footers.",
    )
    census.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    add_store_options(census)
    census.add_argument(
        "--save", required=True, help="a new .parquet or .csv for the list"
    )

    metadata = add_command(
        "metadata",
        _metadata,
        "Turn all metadata documents of a store into one typed table.",
    )
    metadata.add_argument(
        "--model-output", required=True, help="root of the model's per-task files"
    )
    add_store_options(metadata)
    metadata.add_argument(
        "--output",
        required=True,
        help="folder for the table, its fields and the rejected files",
    )
    metadata.add_argument(
        "--overwrite", action="store_true", help="replace the tables of an earlier run"
    )

    follow = add_command(
        "follow", _follow, "Keep a table current as Parquet files arrive."
    )
    follow.add_argument("table", choices=STREAMS)
    follow.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    follow.add_argument(
        "--output-root",
        required=True,
        help="where the table and the stream's progress are kept",
    )
    follow.add_argument(
        "--every",
        help='such as "1 minute"; without it, work off what has arrived and stop',
    )

    query = add_command(
        "query", _cmd_query, "Run a named query over a folder of input tables."
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--tables", required=True, help="folder of input tables")
    query.add_argument(
        "--production-date",
        type=date.fromisoformat,
        help="the week, for queries about one release",
    )
    query.add_argument("--output-root", help="for queries that publish")
    query.add_argument(
        "--save",
        help="write the result to this new .parquet or .csv instead of showing its start",
    )

    add_command("list", None, "List the named queries with their purposes.")
    return parser
