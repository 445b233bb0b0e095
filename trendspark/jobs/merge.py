"""Publish a release's run metadata, merge the run outputs, and compute the trend table."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.labels import artifact_path
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.layout import ReleaseFolder
from trendspark.operators.joins import union_by_name
from trendspark.operators.runs import (
    Layout,
    sort_partitions_by_task,
    with_artifact_paths,
)
from trendspark.operators.trends import (
    TREND_INPUT_COLUMNS,
    compute_pooled_trends,
    row_tallies,
    sort_trends,
)
from trendspark.problems import report
from trendspark.sources.census import report_unreadable
from trendspark.sources.drift import SchemaDrift, detect_schema_drift
from trendspark.sources.listing import is_hidden, build_uri_table, walk
from trendspark.sources.locations import Location, scratch_folder
from trendspark.sources.manifest import MANIFEST, FileManifest
from trendspark.sources.model_store import ModelStore
from trendspark.sources.schemas import Columns
from trendspark.sources.sinks import (
    DEFAULT_ZSTD_LEVEL,
    publish,
    publishing,
    read_output,
    save,
)
from trendspark.sources.small_files import read_preaggregated_rows
from trendspark.vocabulary import DAY_KEY, GROWTH_THRESHOLD, TASK_KEY

# Draw counts are computed once and reused for the missing-output check and the trends. They are published
# with the merged draws, in a hidden folder that readers of the draws skip.
_TALLIES = "_tallies/days.parquet"
_TALLY_COLUMNS = {
    **dict.fromkeys([*TASK_KEY, "geo_value", "disease"], "string"),
    "reference_date": "date",
    **dict.fromkeys(["n_usable", "n_draws", "n_growing"], "bigint"),
}


def publish_runs(
    runs: DataFrame,
    release: ReleaseFolder,
    overwrite: bool = False,
    layout: Layout = artifact_path,
) -> DataFrame:
    """Write the selected runs with their artifact paths and return the published table.

    Downstream steps read this table, so they all use the same selection even if more metadata documents arrive.
    """
    runs_with_paths = with_artifact_paths(runs, layout)
    publish(runs_with_paths, release.metadata, overwrite)
    return runs.sparkSession.read.schema(runs_with_paths.schema).parquet(
        release.metadata.pattern
    )


def merge_output(
    store: ModelStore,
    kind: str,
    runs: DataFrame,
    release: ReleaseFolder,
    overwrite: bool = False,
    strict: bool = False,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
    cluster: bool = False,
) -> list[str]:
    """Publish the runs' ``samples`` or ``summaries`` as one table and return any validation warnings.

    In ``strict`` mode, an empty selection or a run without output raises an error and nothing is published.
    Rows stream from scan to sink in storage order. ``cluster`` ensures that each task's rows are
    contiguous within each output file.

    Files are merged in batches from a manifest; unreadable files are reported and skipped. A restarted merge resumes
    at the interrupted batch. If files have since been added, removed or modified, only the affected batches are
    rewritten. If the merged schema changes, all batches are rewritten.
    """

    def write(df: DataFrame, folder: Location) -> None:
        save(sort_partitions_by_task(df) if cluster else df, folder, zstd_level)

    with scratch_folder(runs.sparkSession) as scratch:
        output = store.output(kind, runs, scratch)
        resume_key = output.fingerprint and output.fingerprint + (
            "-clustered" if cluster else ""
        )
        with publishing(
            release.merged(kind), overwrite, resume_as=resume_key
        ) as staging_dir:
            readable_tasks = output.plan(staging_dir, strict)
            if strict and readable_tasks is not None:
                # Fail fast, before copying any data.
                _check_missing_output(
                    kind, runs, readable_tasks.withColumn("n_usable", F.lit(1)), strict
                )
            row_counts = _get_task_row_counts(
                kind, output.copy_to(staging_dir, write, zstd_level), staging_dir
            )
            readable_counts = (
                row_counts
                if readable_tasks is None
                else row_counts.join(readable_tasks, TASK_KEY, "left_semi")
            )
            return _check_missing_output(kind, runs, readable_counts, strict)


def publish_trends(release: ReleaseFolder, overwrite: bool = False) -> None:
    """Write the sorted trend table for a release's merged draws as Parquet and CSV."""
    trends = materialize(
        sort_trends(
            compute_pooled_trends(
                read_output(release.samples / _TALLIES, _TALLY_COLUMNS)
            )
        )
    )
    writes = [
        partial(publish, trends, target, overwrite)
        for target in (release.trends, release.trends_csv)
    ]
    run_concurrently(trends.sparkSession, writes)


def merge_file_sets(
    file_sets: Mapping[str, Sequence[str]],
    expected_columns: Columns,
    target: Location,
    overwrite: bool = False,
) -> list[SchemaDrift]:
    """Merge files from several model versions into one table with a unified schema, and report schema drift.

    Each set lists files or folders. A missing path or unreadable file raises an error that identifies it.
    """
    with scratch_folder(target.spark) as scratch, publishing(
        target, overwrite
    ) as staging_dir:
        listings = [
            partial(_list_file_set, name, paths, scratch)
            for name, paths in file_sets.items()
        ]
        manifest = FileManifest.plan(
            union_by_name(run_concurrently(target.spark, listings)),
            staging_dir / MANIFEST,
            expected_columns,
        )
        report_unreadable(manifest.files, strict=True)
        manifest.copy_to(staging_dir, labels={})
        file_set_schemas = sorted(
            manifest.files.select("file_set", "schema_id").distinct().collect()
        )
    findings = [
        detect_schema_drift(
            name,
            manifest.schemas[schema_id].columns,
            expected_columns,
            manifest.columns,
        )
        for name, schema_id in file_set_schemas
    ]
    drift = list(dict.fromkeys(chain.from_iterable(findings)))
    for finding in drift:
        report(str(finding))
    return drift


def _list_file_set(name: str, paths: Sequence[str], scratch: Location) -> DataFrame:
    roots = [Location(scratch.spark, path) for path in paths]
    if missing_uris := [root.uri for root in roots if not root.exists()]:
        raise FileNotFoundError(missing_uris[0])
    prefix_length = commonprefix([f"{root.absolute}/" for root in roots]).rfind("/") + 1
    files = walk(build_uri_table(scratch.spark, roots), scratch).distinct()
    visible_files = files.filter(~is_hidden(F.substr("uri", F.lit(prefix_length + 1))))
    return visible_files.withColumns(
        {"source_path": F.col("uri"), "file_set": F.lit(name)}
    )


def _get_task_row_counts(
    kind: str, merged_df: DataFrame, staging_dir: Location
) -> DataFrame:
    if kind != "samples":
        return row_tallies(merged_df, TASK_KEY)
    if not (staging_dir / _TALLIES).exists():
        draws = read_preaggregated_rows(
            staging_dir,
            dict(merged_df.select(*TASK_KEY, *TREND_INPUT_COLUMNS).dtypes),
            value=GROWTH_THRESHOLD,
        )
        publish(
            row_tallies(draws, [*TASK_KEY, *DAY_KEY], weight="n_rows"),
            staging_dir / _TALLIES,
        )
    return read_output(staging_dir / _TALLIES, _TALLY_COLUMNS)


def _check_missing_output(
    kind: str, runs: DataFrame, row_counts: DataFrame, strict: bool
) -> list[str]:
    usable_counts = row_counts.groupBy(*TASK_KEY).agg(
        F.sum("n_usable").alias("n_usable")
    )
    tasks = runs.select(*TASK_KEY).join(usable_counts, TASK_KEY, "left")
    is_missing = F.col("n_usable").isNull()
    is_unusable = F.col("n_usable") == 0
    least_usable_task = F.min_by(
        F.concat_ws("/", *TASK_KEY), F.struct("n_usable", *TASK_KEY)
    )
    stats = tasks.agg(
        F.count("*"), F.count_if(is_missing), F.count_if(is_unusable), least_usable_task
    )
    n_runs, n_missing, n_unusable, example_task = stats.first()
    if n_unusable:
        # Stored nulls are counted as is, but null draws are indistinguishable from a definite decline.
        report(f"{n_unusable} selected tasks have no usable row in their {kind}")
    if n_runs == 0:
        return [
            report(f"No runs are selected, so there are no {kind} to merge", strict)
        ]
    if n_missing:
        return [
            report(
                f"{n_missing} of {n_runs} selected tasks have no {kind}, such as {example_task}",
                strict,
            )
        ]
    return []
