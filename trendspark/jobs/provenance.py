"""Reconcile releases against the source files they were merged from.

A file can arrive after its release was built, be overwritten by a task rerun, or be deleted. Each file merge saves a
manifest, so sizes and modification times are enough to detect this: no draws are read, and only the releases' own
paths are looked up. Manifests are scanned together across releases, and shared files are looked up only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.rules import first_matching_rule
from trendspark.jobs.layout import ReleaseFolder
from trendspark.problems import DataValidationError, report
from trendspark.sources.listing import FILE_COLUMNS
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.manifest import get_manifest_files_path
from trendspark.sources.model_store import FileStore
from trendspark.sources.schemas import Columns, create_empty_table
from trendspark.sources.sinks import read_outputs
from trendspark.vocabulary import TASK_KEY

CURRENT = "current"
CHANGED = "changed"
CLEARED = "cleared"
LANDED_LATE = "landed_late"
UNREADABLE = "unreadable"
MISSING = "missing"

# Findings that require rebuilding the release.
OUTDATED_FINDINGS = (CHANGED, LANDED_LATE)

_KINDS = ("samples", "summaries")
_KEY = ["release", "kind", *TASK_KEY]
_FINDING_COLUMNS = {
    **dict.fromkeys([*_KEY, "source_path", "finding"], "string"),
    "n_merged_rows": "bigint",
}
_RUN_COLUMNS = dict.fromkeys(
    [*TASK_KEY, *(f"blob_{kind}_path" for kind in _KINDS)], "string"
)
_MANIFEST_COLUMNS = {
    **dict.fromkeys(TASK_KEY, "string"),
    **FILE_COLUMNS,
    "n_rows": "bigint",
    "batch": "bigint",
}


def list_releases(root: Location) -> list[ReleaseFolder]:
    """List the releases under an output root that have published run metadata."""
    folders = [ReleaseFolder(root, child.name) for child in root.children()]
    return [release for release in folders if release.metadata.exists()]


def trace_sources(releases: Sequence[ReleaseFolder], store: FileStore) -> DataFrame:
    """Return ``source_path``, ``finding`` and ``n_merged_rows`` per ``release``, output ``kind`` and selected task.

    A merged file is ``current``, ``changed`` (in size, modification time or part files), or ``cleared`` (deleted).
    An unmerged file has zero merged rows and is ``landed_late`` if it was added or replaced after the merge,
    ``unreadable`` if it could not be read and has not changed, or ``missing`` otherwise.

    Release names must be unique. Releases without manifests (unfinished or not built from files) are reported and
    skipped. A missing store raises an error, since all its files would otherwise appear to be deleted.
    """
    spark = store.root.spark
    if not store.root.exists():
        raise DataValidationError(f"There is no store at {store.root}")
    if len({release.name for release in releases}) < len(releases):
        raise ValueError("The releases must have different names")
    traceable = [release for release in releases if _has_manifests(release)]
    if skipped_names := [
        release.name for release in releases if release not in traceable
    ]:
        report(
            f"{len(skipped_names)} releases have no manifests of their files, such as {skipped_names[0]}"
        )
    if not traceable:
        return create_empty_table(spark, _FINDING_COLUMNS)

    manifest_hash = F.col("then")
    current_hash = F.col("now")
    was_merged = F.col("n_merged_rows").isNotNull()
    finding = first_matching_rule(
        {
            CURRENT: was_merged & (manifest_hash == current_hash),
            CHANGED: was_merged & current_hash.isNotNull(),
            CLEARED: was_merged,
            UNREADABLE: manifest_hash == current_hash,
            LANDED_LATE: current_hash.isNotNull(),
        },
        otherwise=MISSING,
    )
    with scratch_folder(spark) as scratch:
        selected_files = materialize_in(scratch, _read_selected_files(traceable))
        current_files = store.files_at(
            selected_files.select("source_path").dropna().distinct(), scratch
        )
        current_hashes = current_files.groupBy("source_path").agg(_state().alias("now"))
        joined_df = selected_files.join(
            _read_planned_files(traceable), _KEY, "left"
        ).join(current_hashes, "source_path", "left")
        return materialize(
            joined_df.withColumn("finding", finding)
            .fillna({"n_merged_rows": 0})
            .select(*_FINDING_COLUMNS)
        )


def _has_manifests(release: ReleaseFolder) -> bool:
    return release.metadata.exists() and all(
        get_manifest_files_path(release.merged(kind)).exists() for kind in _KINDS
    )


def _state() -> Column:
    """Return an order-independent hash of a task's part file metadata."""
    return F.bit_xor(F.xxhash64(*FILE_COLUMNS))


def _read_selected_files(releases: Sequence[ReleaseFolder]) -> DataFrame:
    """Read the expected source file paths from each release's run metadata."""
    paths = [
        F.struct(
            F.lit(kind).alias("kind"), F.col(f"blob_{kind}_path").alias("source_path")
        )
        for kind in _KINDS
    ]
    runs = _read_across_releases(
        releases, [release.metadata for release in releases], _RUN_COLUMNS
    )
    return runs.select("release", *TASK_KEY, F.inline(F.array(*paths))).distinct()


def _read_planned_files(releases: Sequence[ReleaseFolder]) -> DataFrame:
    """Return each task's file metadata hash at merge time (``then``). ``n_merged_rows`` is null for skipped files."""
    samples, summaries = (
        _read_across_releases(
            releases,
            [get_manifest_files_path(release.merged(kind)) for release in releases],
            _MANIFEST_COLUMNS,
        ).withColumn("kind", F.lit(kind))
        for kind in _KINDS
    )
    n_merged_rows = F.sum(F.when(F.col("batch").isNotNull(), F.col("n_rows"))).alias(
        "n_merged_rows"
    )
    return (
        samples.union(summaries)
        .groupBy(*_KEY)
        .agg(_state().alias("then"), n_merged_rows)
    )


def _read_across_releases(
    releases: Sequence[ReleaseFolder], tables: Sequence[Location], columns: Columns
) -> DataFrame:
    """Read the same table from every release in one scan, deriving the ``release`` column from each file's URI."""
    df = read_outputs(tables[0].spark, tables, columns)
    depth = tables[0].uri.removeprefix(releases[0].root.uri).count("/") + 1
    encoded_name = F.element_at(
        F.split(df.metadataColumn("_metadata")["file_path"], "/"), -depth
    )
    # Escape "+" first: it is a literal in a URI path, but url_decode would convert it to a space.
    return df.select(
        *columns,
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
            "release"
        ),
    )
