"""Backfill the trend tables of multiple historical releases in one job."""

import hashlib
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.times import format_file_timestamp
from trendspark.jobs.journal import Journal
from trendspark.jobs.layout import ReleaseFolder
from trendspark.operators.runs import build_job_filter, with_artifact_paths
from trendspark.operators.trends import growth_by_release
from trendspark.sources.locations import Location
from trendspark.sources.sinks import install, publish_partitions, read_outputs
from trendspark.vocabulary import DAY_KEY

BACKFILL_COLUMNS = {
    "release_name": "string",
    "geo_value": "string",
    "disease": "string",
    "reference_date": "date",
    "n_draws": "bigint",
    "p_growing": "double",
    "five_cat_p_growing": "string",
}

# Status markers written to each claimed release's journal after the request digest.
_INSTALLING, _DONE = "installing", "done"


def backfill(
    selected_runs: DataFrame,
    samples: DataFrame,
    root: Location,
    production_dates: Sequence[date] | None = None,
    rebuild: bool = False,
    releases_per_pass: int = 26,
) -> list[str]:
    """Publish runs and trends for each production date under ``root/<yyyyMMdd>`` and return the built release names.

    Releases that already have a trend table are skipped unless ``rebuild`` is set. All pending releases are journaled
    before any is modified, so an interrupted backfill resumes with the unfinished ones, with or without ``rebuild``.
    Releases are processed in batches of ``releases_per_pass``, with one scan of their jobs' draws per batch. An
    interruption loses at most one batch of work.
    """
    if production_dates is not None:
        selected_runs = selected_runs.filter(
            F.col("production_date").isin(list(production_dates))
        )
    release_runs = with_artifact_paths(selected_runs).withColumn(
        "release_name", F.date_format("production_date", "yyyyMMdd")
    )
    runs = materialize(release_runs)
    names = sorted(
        row.release_name for row in runs.select("release_name").distinct().collect()
    )
    journals = _claim_releases([ReleaseFolder(root, name) for name in names], rebuild)

    for batch in batched(journals, releases_per_pass):
        with root.staging() as staging:
            _stage_releases(
                runs.filter(F.col("release_name").isin(*batch)), samples, staging, batch
            )
            for name in batch:
                staged, release = ReleaseFolder(staging, name), ReleaseFolder(
                    root, name
                )
                journals[name].record(_INSTALLING)
                install(staged.metadata, release.metadata)
                install(staged.trends, release.trends)
                journals[name].record(_DONE)
    return list(journals)


def read_backfill(root: Location) -> DataFrame:
    """Read the trend tables of releases named by production date, skipping partially overwritten releases."""
    releases = [
        ReleaseFolder(root, folder.name)
        for folder in root.children()
        if folder.name.isdigit()
    ]
    return read_outputs(
        root.spark,
        [release.trends for release in releases if _is_complete(release)],
        BACKFILL_COLUMNS,
    )


def _claim_releases(
    releases: Sequence[ReleaseFolder], rebuild: bool
) -> dict[str, Journal]:
    """Claim the releases that need building and return their journals, keyed by release name.

    All journals of a backfill share one build name. Only a request for exactly the same releases counts as a restart
    and reuses that name. Any other request starts a new backfill, in which no release counts as already rebuilt.
    """
    request_digest = hashlib.sha256(
        " ".join(release.name for release in releases).encode()
    ).hexdigest()[:16]
    latest_journals = {
        release.name: Journal.last_in(release.backfills) for release in releases
    }
    interrupted = {
        name: journal
        for name, journal in latest_journals.items()
        if journal and not journal.has(_DONE)
    }
    resumable_builds = [
        journal.build_name
        for journal in interrupted.values()
        if journal.has(request_digest)
    ]
    build_name = max(resumable_builds, default=format_file_timestamp())
    journals = {}
    for release in releases:
        previous_journal = latest_journals[release.name]
        is_claimed = (
            previous_journal is not None and previous_journal.build_name >= build_name
        )
        if release.name in interrupted and is_claimed:
            journals[release.name] = previous_journal
        elif (
            release.name in interrupted
            or (rebuild and not is_claimed)
            or not release.trends.exists()
        ):
            journals[release.name] = Journal(release.backfills / build_name)
            if release.name in interrupted and previous_journal.has(_INSTALLING):
                journals[release.name].record(_INSTALLING)
            journals[release.name].record(request_digest)
    return journals


def _stage_releases(
    runs: DataFrame, samples: DataFrame, staging: Location, names: Sequence[str]
) -> None:
    publish_partitions(
        runs,
        "release_name",
        staging,
        lambda name: ReleaseFolder(staging, name).metadata,
    )
    publish_partitions(
        growth_by_release(runs, samples.filter(build_job_filter(runs))).select(
            *BACKFILL_COLUMNS
        ),
        "release_name",
        staging,
        lambda name: ReleaseFolder(staging, name).trends,
        order_by=DAY_KEY,
        even_if_empty=names,
    )


def _is_complete(release: ReleaseFolder) -> bool:
    journal = Journal.last_in(release.backfills)
    return release.trends.exists() and (
        journal is None or journal.has(_DONE) or not journal.has(_INSTALLING)
    )
