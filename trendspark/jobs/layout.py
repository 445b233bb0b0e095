"""Directory layout of release outputs under the output root.

::

    <release>/internal-review/metadata.parquet, samples.parquet, summaries.parquet
    <release>/internal-review/p_growing.parquet, p_growing.csv, wide_summaries.parquet
    <release>/internal-review/report/<edition>/<disease>/<table>.parquet
    <release>/internal-review/report/current/<number>/pointer.json
    <release>/internal-review/report/<disease>/rt_summaries.parquet, charts.json
    <release>/internal-review/job_<job_id>/merged.csv
    <release>/release/merged_release.csv, <run date>_<disease>_<map or timeseries>_data.csv
    latest/current/<number>/pointer.json
    latest/<disease>/rt_summaries.parquet
    production_index/<time>.csv
"""

from datetime import date

from trendspark.sources.locations import Location, sanitize_path_segment

LATEST = "latest"


class ReleaseFolder:
    """Output paths for one release. The paths may not exist yet."""

    def __init__(self, root: Location, name: str):
        self.root = root
        self.name = name
        self.folder = root / name
        self.builds = self.folder / "_builds"
        self.backfills = self.folder / "_backfills"
        self.internal = self.folder / "internal-review"
        self.metadata = self.internal / "metadata.parquet"
        self.samples = self.merged("samples")
        self.summaries = self.merged("summaries")
        self.trends = self.internal / "p_growing.parquet"
        self.trends_csv = self.internal / "p_growing.csv"
        self.report = self.internal / "report"
        self.wide_summaries = self.internal / "wide_summaries.parquet"
        self.unmatched_exclusions = self.internal / "unmatched_exclusions.csv"
        self.public = self.folder / "release"
        self.release_table = self.public / "merged_release.csv"

    def merged(self, kind: str) -> Location:
        return self.internal / f"{kind}.parquet"

    def charts(self, disease: str) -> Location:
        return self.report / sanitize_path_segment(disease) / "charts.json"

    def job_table(self, job_id: str) -> Location:
        return self.internal / f"job_{sanitize_path_segment(job_id)}" / "merged.csv"

    def job_folders(self) -> list[Location]:
        return [
            folder
            for folder in self.internal.children()
            if folder.name.startswith("job_")
        ]

    def extract(self, kind: str, run_date: date, disease: str) -> Location:
        return self.public / extract_name(
            kind, run_date, sanitize_path_segment(disease)
        )

    def extracts(self, kind: str) -> list[Location]:
        return [
            output
            for output in self.public.children()
            if output.name.endswith(f"_{kind}_data.csv")
        ]


def dated_name(production_date: date) -> str:
    """Format a production date as a ``YYYYMMDD`` release name."""
    return production_date.isoformat().replace("-", "")


def extract_name(kind: str, run_date: date, disease: str) -> str:
    """Return the file name the website expects for a disease's ``map`` or ``timeseries`` extract."""
    return f"{run_date}_{disease}_{kind}_data.csv"


def report_table(folder: Location, table: str, disease: str) -> Location:
    """Return a table's path within an edition, a release's report folder or the ``latest`` folder."""
    return folder / sanitize_path_segment(disease) / f"{table}.parquet"
