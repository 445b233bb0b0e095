"""Maintain a type 2 (SCD2) history of all snapshots, storing a count only when it changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.revisions import (
    HISTORY_COLUMNS,
    extend_history,
    build_value_history,
)
from trendspark.operators.snapshots import get_snapshot_dates, filter_snapshot
from trendspark.problems import DataValidationError
from trendspark.sources.locations import Location
from trendspark.sources.sinks import read_outputs, writer
from trendspark.sources.versions import VersionStore

_MERGED_DATES = "_merged"


class SnapshotHistory:
    """Versioned history in which each merge stores the rows it closed and all rows that remain open.

    Closed rows are immutable, so a merge reads and writes roughly one snapshot's worth of rows
    regardless of history length. Only an out-of-order snapshot requires a full rebuild.
    """

    def __init__(self, root: Location):
        self.versions = VersionStore(root)

    def report_dates(self) -> list[date]:
        """Return the report dates of the merged snapshots in ascending order."""
        markers = [
            marker
            for folder in self.versions.live_folders()
            for marker in (folder / _MERGED_DATES).children()
        ]
        return sorted(date.fromisoformat(marker.name) for marker in markers)

    def read(self) -> DataFrame:
        folders = self.versions.live_folders()
        return self._read(folders, is_open=False).union(
            self._read(folders[:1], is_open=True)
        )

    def merge(self, snapshot: DataFrame, report_date: date) -> bool:
        """Merge the next snapshot. Return False if it is already merged, and raise if it is out of order."""
        merged_dates = self.report_dates()
        if report_date in merged_dates:
            return False
        if merged_dates and report_date < merged_dates[-1]:
            raise DataValidationError(
                f"The history reaches {merged_dates[-1]}; catch up with all snapshots to add {report_date}"
            )
        open_rows = self._read(self.versions.live_folders()[:1], is_open=True)
        self._commit(extend_history(open_rows, snapshot, report_date), [report_date])
        return True

    def catch_up(self, snapshots: DataFrame) -> None:
        """Merge all new snapshots.

        An initial load processes all but the latest snapshot in a single pass. A late-arriving snapshot triggers
        the same full rebuild, which requires ``snapshots`` to contain every previously merged snapshot.
        """
        snapshot_dates = get_snapshot_dates(snapshots)
        merged_dates = self.report_dates()
        new_dates = [day for day in snapshot_dates if day not in merged_dates]
        if new_dates and (not merged_dates or new_dates[0] < merged_dates[-1]):
            if missing_dates := set(merged_dates) - set(snapshot_dates):
                raise DataValidationError(
                    f"The snapshot of {new_dates[0]} is late, and a rebuild needs that of {min(missing_dates)} too"
                )
            *earlier_dates, latest_date = snapshot_dates
            if earlier_dates:
                self._commit(
                    build_value_history(
                        snapshots.filter(F.col("report_date") < latest_date),
                        earlier_dates,
                    ),
                    earlier_dates,
                    True,
                )
            new_dates = [latest_date]
        for report_date in new_dates:
            self.merge(filter_snapshot(snapshots, report_date), report_date)

    def _commit(
        self, df: DataFrame, report_dates: Sequence[date], is_full_rebuild: bool = False
    ) -> None:
        flagged_df = df.select(
            *HISTORY_COLUMNS, F.col("valid_to").isNull().alias("is_open")
        )
        with self.versions.commit(
            (self.versions.newest() or 0) + 1, is_full_rebuild
        ) as folder:
            writer(flagged_df, folder.name).partitionBy("is_open").save(folder.uri)
            for report_date in report_dates:
                (folder / _MERGED_DATES / report_date.isoformat()).touch()

    def _read(self, folders: Sequence[Location], is_open: bool) -> DataFrame:
        partitions = [folder / f"is_open={str(is_open).lower()}" for folder in folders]
        return read_outputs(
            self.versions.root.spark,
            [path for path in partitions if path.exists()],
            HISTORY_COLUMNS,
        )
