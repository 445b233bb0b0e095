"""Operators for the production index, which maps each Friday release to its model run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.times import release_friday
from trendspark.operators.runs import run_date

# Index versions have this file name prefix and suffix; backups and drafts do not.
INDEX_PREFIX = "production_index"
INDEX_SUFFIX = ".csv"

_VERSION_KEY = ["file_name", "created_at"]


def get_latest_version(files: DataFrame) -> DataFrame:
    """Return the row for the latest index file, if any. File names contain local times, so they only break ties."""
    name = F.col("file_name")
    versions = files.filter(name.startswith(INDEX_PREFIX) & name.endswith(INDEX_SUFFIX))
    return versions.orderBy(F.desc("created_at"), F.desc("file_name")).limit(1)


def current_index(archive: DataFrame) -> DataFrame:
    """Return the latest version's rows from an archive of all index versions."""
    latest_version = get_latest_version(archive.select(*_VERSION_KEY))
    return archive.join(latest_version, _VERSION_KEY, "left_semi").select(
        "release_date", "run_date"
    )


def build_index_entry(runs: DataFrame, today: date) -> DataFrame:
    """Build the index row, with ``n_run_dates``, for a release created ``today``. Empty if there are no runs."""
    entry = run_date(runs).filter(F.col("run_date").isNotNull())
    return entry.select(
        release_friday(F.lit(today)).alias("release_date"), "run_date", "n_run_dates"
    )


def upsert_index(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert run dates into the index by ``release_date``. Expects one update per release.

    An update with a null run date keeps the existing value. Other rows are preserved, including duplicates and nulls.
    """
    changes = updates.select("release_date", F.col("run_date").alias("new_run_date"))
    merged = index.join(changes, "release_date", "full")
    return merged.select(
        "release_date", F.coalesce("new_run_date", "run_date").alias("run_date")
    )


def sort_index(index: DataFrame) -> DataFrame:
    """Sort the index by release date and run date for writing."""
    return index.orderBy("release_date", "run_date")


def get_latest_production_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the ``run_date`` and ``request_id`` of the latest successful production request per release date.

    Each request overwrites its release's index row, so applying only these is equivalent to applying all in order.
    """
    successful = resolved_requests.filter(
        (F.col("status") == "ok") & F.col("is_prod_run")
    )
    latest = successful.groupBy("release_date").agg(
        F.max(F.struct("received_at", "request_id", "run_date")).alias("last")
    )
    return latest.select("release_date", "last.run_date", "last.request_id")
