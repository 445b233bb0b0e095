"""Add versions to the production index."""

from datetime import date

from pyspark.sql import DataFrame

from trendspark.checkpoints import materialize
from trendspark.operators.production_index import (
    build_index_entry,
    get_latest_production_requests,
    upsert_index,
)
from trendspark.problems import report
from trendspark.sources.index_files import IndexFiles, IndexHead
from trendspark.sources.locations import Location
from trendspark.sources.sinks import OutputExistsError


def advance_index(
    index: IndexFiles,
    runs: DataFrame,
    today: date,
    version_name: str | None = None,
    seen: IndexHead | None = None,
) -> Location | None:
    """Upsert the entry for this Friday's release from ``runs``. Return the new version, or None if there are no runs.

    Call this only for production releases, after all their tables are published. Passing ``version_name`` makes
    the call idempotent. Entries added by other releases, either concurrently or since the ``seen`` index head
    was read, are preserved.
    """
    if version_name is not None and index.version_named(version_name).exists():
        return index.version_named(version_name)
    entry_df = materialize(build_index_entry(runs, today))
    entry = entry_df.first()
    if entry is None:
        report("No runs are selected, so the production index stays as it is")
        return None
    if entry.n_run_dates > 1:
        report(
            f"The selected tasks ran on {entry.n_run_dates} days; the index records the first, {entry.run_date}"
        )
    try:
        return index.update(
            lambda index_df: upsert_index(index_df, entry_df), version_name, seen
        )
    except OutputExistsError:
        # A previous call may have been interrupted after committing its version but before making it visible.
        if version_name is None or not index.version_named(version_name).exists():
            raise
        return index.version_named(version_name)


def replay_requests(index: IndexFiles, resolved_requests: DataFrame) -> DataFrame:
    """Repair the index by replaying the production request log into a single new version.

    Return that version with the ``request_id`` that last updated each entry.
    """
    latest_requests = materialize(get_latest_production_requests(resolved_requests))
    version = index.update(lambda index_df: upsert_index(index_df, latest_requests))
    return index.read(version).join(
        latest_requests.drop("run_date"), "release_date", "left"
    )
