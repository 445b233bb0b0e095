"""Read the input tables, each stored as ``<name>.parquet`` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.sources import schemas
from trendspark.sources.locations import Location


class TableReader:
    """Reads tables with explicit schemas, so query planning does not open any files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
            self._pattern(name)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, including any undeclared columns."""
        return self.spark.read.parquet(self._pattern(name))

    def _pattern(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").pattern

    @property
    def metadata(self) -> DataFrame:
        return self.read("task_metadata")

    @property
    def samples(self) -> DataFrame:
        return self.read("task_samples")

    @property
    def summaries(self) -> DataFrame:
        return self.read("task_summaries")

    @property
    def diagnostics(self) -> DataFrame:
        return self.read("task_diagnostics")

    @property
    def experiment_files(self) -> DataFrame:
        return self.read("experiment_files")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("visit_snapshots")

    @property
    def exclusions(self) -> DataFrame:
        return self.read("review_exclusions")

    @property
    def shapes(self) -> DataFrame:
        return self.read("map_shapes")

    @property
    def borders(self) -> DataFrame:
        return self.read("map_borders")

    @property
    def index_versions(self) -> DataFrame:
        return self.read("index_versions")

    @property
    def requests(self) -> DataFrame:
        return self.read("release_requests")
