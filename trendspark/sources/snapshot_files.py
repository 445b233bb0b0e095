"""Read visit snapshots stored as ``gold/<report_date>.parquet``, each a single file or a folder of part files."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.times import DATE_PATTERN
from trendspark.sources.locations import Location
from trendspark.sources.schemas import (
    SNAPSHOT_FILE,
    VISIT_SNAPSHOTS,
    create_empty_table,
)
from trendspark.sources.sinks import read_outputs

SNAPSHOT_FOLDER = "gold"


def get_snapshot_path(report_date: date | str) -> str:
    """Return a snapshot's path relative to the root."""
    return f"{SNAPSHOT_FOLDER}/{report_date}.parquet"


def list_report_dates(root: Location) -> list[date]:
    """List the dates that have a snapshot, using only the file names."""
    matches = [
        re.fullmatch(rf"({DATE_PATTERN})\.parquet", file.name)
        for file in (root / SNAPSHOT_FOLDER).children()
    ]
    return [date.fromisoformat(match.group(1)) for match in matches if match]


def read_snapshots(
    root: Location, report_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the snapshots for ``report_dates`` (default: all) in one scan. Categorical columns are read as strings.

    ``report_date`` is derived only from the file path, so filtering on it prunes files before Spark opens them.
    """
    report_dates = (
        list_report_dates(root) if report_dates is None else sorted(set(report_dates))
    )
    if not report_dates:
        return create_empty_table(root.spark, VISIT_SNAPSHOTS)
    df = read_outputs(
        root.spark,
        [root / get_snapshot_path(report_date) for report_date in report_dates],
        SNAPSHOT_FILE,
    )
    relative_path = F.substring_index("_metadata.file_path", f"/{SNAPSHOT_FOLDER}/", -1)
    return df.select(
        F.substring_index(relative_path, ".", 1).cast("date").alias("report_date"), "*"
    )
