"""Write a release's CSV files: the wide table for each job and the public files published after review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.journal import Journal
from trendspark.jobs.layout import ReleaseFolder, extract_name
from trendspark.operators import publication
from trendspark.operators.runs import run_date
from trendspark.problems import DataValidationError, report
from trendspark.sources.sinks import (
    publish,
    publish_partitions,
    read_output,
    read_outputs,
    retire_output,
)

_PUBLIC_ORDER = ["location", "reference_date"]


def publish_job_tables(merged_df: DataFrame, release: ReleaseFolder) -> DataFrame:
    """Write each job's ``merged.csv`` for internal review and read them back as one DataFrame."""
    output_df = merged_df.select(*publication.MERGED_COLUMNS)
    sort_columns = ["geo_value", "reference_date"]
    written_paths = publish_partitions(
        output_df,
        "job_id",
        release.internal,
        release.job_table,
        order_by=sort_columns,
        overwrite=True,
    ).written
    current_names = {table.parent.name for table in written_paths.values()}
    for folder in release.job_folders():
        if folder.name not in current_names:
            retire_output(folder)
    return read_outputs(
        merged_df.sparkSession, written_paths.values(), publication.MERGED_COLUMNS
    )


def publish_release_table(release_df: DataFrame, release: ReleaseFolder) -> DataFrame:
    """Write ``merged_release.csv`` and give it back as read."""
    publish(
        release_df.orderBy("disease", *_PUBLIC_ORDER),
        release.release_table,
        overwrite=True,
    )
    return read_output(release.release_table, publication.RELEASE_COLUMNS)


def report_unmatched_exclusions(
    exclusions: DataFrame, runs: DataFrame, release: ReleaseFolder
) -> int:
    """Write the exclusions that match no run to the internal review folder and return their count."""
    publish(
        publication.unmatched_exclusions(exclusions, runs),
        release.unmatched_exclusions,
        overwrite=True,
    )
    n_unmatched = read_output(
        release.unmatched_exclusions, dict(exclusions.dtypes)
    ).count()
    if n_unmatched:
        report(
            f"{n_unmatched} exclusions match no selected task; see {release.unmatched_exclusions}"
        )
    return n_unmatched


def publish_extract(
    df: DataFrame, kind: str, runs: DataFrame, release: ReleaseFolder
) -> DataFrame:
    """Write the website's ``map`` or ``timeseries`` file for each disease and read them back with ``file_name``.

    The files replace all existing extracts of the same kind, including those with a different run date.
    """
    extract_date: date | None = run_date(runs).first().run_date
    written_paths = publish_partitions(
        df,
        "disease",
        release.public,
        lambda disease: release.extract(kind, extract_date, disease),
        order_by=_PUBLIC_ORDER,
        overwrite=True,
    ).written
    current_names = {extract.name for extract in written_paths.values()}
    for extract in release.extracts(kind):
        if extract.name not in current_names:
            retire_output(extract)
    extracts = read_outputs(df.sparkSession, written_paths.values(), dict(df.dtypes))
    return extracts.select(
        F.format_string(extract_name(kind, extract_date, "%s"), "disease").alias(
            "file_name"
        ),
        "*",
    )


def publish_public_files(release: ReleaseFolder, exclusions: DataFrame) -> None:
    """Write all CSV files for a complete release. Rerun this whenever the review decisions change."""
    journal = Journal.last(release)
    if journal is None or not journal.is_finished:
        raise DataValidationError(f"The build of {release.folder} is not finished")
    if journal.lacks_output:
        raise DataValidationError(
            f"Some tasks of {release.folder} have no output; build it again once they have"
        )
    runs = read_output(release.metadata)
    samples = read_output(release.samples)
    summaries = read_output(release.summaries)
    merged_df = materialize(
        publication.build_merged_table(runs, summaries, samples, release.name)
    )
    # Include exclusions with a missing or unparseable date, since they may be intended for this release.
    production_dates = [
        row.production_date
        for row in runs.select("production_date").distinct().collect()
    ]
    relevant_exclusions = exclusions.filter(
        F.col("production_date").isin(production_dates)
        | F.col("production_date").isNull()
    )
    run_concurrently(
        release.root.spark,
        [
            lambda: publish_job_tables(merged_df, release),
            lambda: report_unmatched_exclusions(relevant_exclusions, runs, release),
            lambda: publish_release_table(
                publication.release_table(merged_df, exclusions), release
            ),
            lambda: publish_extract(
                publication.build_map_extract(merged_df, exclusions),
                "map",
                runs,
                release,
            ),
            lambda: publish_extract(
                publication.build_timeseries_extract(merged_df, exclusions),
                "timeseries",
                runs,
                release,
            ),
        ],
    )
