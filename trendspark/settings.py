"""Size thresholds that select between equivalent execution strategies.

Each is read from the Spark session, so it can be tuned with ``--conf``. None of them ever drops rows.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitSetting:
    """A Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = LimitSetting("spark.trendspark.maxGroupRows", 250_000)

# Tables with more rows than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = LimitSetting("spark.trendspark.maxBroadcastRows", 500_000)

# Above this many jobs, scans filter on a job ID range instead of an IN list.
MAX_LISTED_JOBS = LimitSetting("spark.trendspark.maxListedJobs", 10_000)

# If a batch has more small files of one schema than this, tasks read them directly, bypassing Spark's reader.
MAX_SCANNED_FILES = LimitSetting("spark.trendspark.maxScannedFiles", 100)

# Map boundaries are split into blocks of about this many edges. Each task processes one block at a time.
BLOCK_EDGES = LimitSetting("spark.trendspark.blockEdges", 250_000)

# An as-of join broadcasts a right table of up to this many rows, and otherwise shuffles both tables.
MAX_SEARCHED_ROWS = LimitSetting("spark.trendspark.maxSearchedRows", 10_000)

# Maximum number of JSON fields inferred as columns. Less frequent fields are kept as JSON text.
MAX_INFERRED_FIELDS = LimitSetting("spark.trendspark.maxInferredFields", 5_000)
