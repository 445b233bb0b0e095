"""Track model runs as their metadata and output arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trendspark.checkpoints import materialize
from trendspark.functions.times import parse_run_at
from trendspark.operators.runs import (
    deduplicate_tasks,
    build_job_filter,
    with_run_timestamp,
)
from trendspark.operators.trends import TREND_COLUMNS, classify_growth, growth_counts
from trendspark.sources.locations import Location
from trendspark.sources.versions import REMOVED_COL, KeyedTable
from trendspark.streaming.maintained import StreamingTable
from trendspark.vocabulary import DAY_KEY, RUN_KEY, TASK_KEY


def _deduplicate_tasks(metadata: DataFrame) -> DataFrame:
    """Drop rows with an unparseable ``run_at`` and deduplicate by task. The state store holds one key per task."""
    runs = with_run_timestamp(metadata.select(*TASK_KEY, *RUN_KEY, "run_at"))
    return deduplicate_tasks(runs.filter(F.col("run_at").isNotNull()))


class LatestRuns(StreamingTable):
    """The latest run and run count per series and production date, from a metadata stream.

    Rows with an unparseable ``run_at`` are written to the ``quarantine`` folder.
    """

    inputs = ("task_metadata",)
    columns = {
        "disease": "string",
        "geo_value": "string",
        "production_date": "date",
        "job_id": "string",
        "task_id": "string",
        "run_at": "timestamp",
        "n_runs": "bigint",
    }
    keys = RUN_KEY

    @property
    def quarantine(self) -> Location:
        return self.root / "quarantine"

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_run = F.max(F.struct("run_at", *TASK_KEY)).alias("last")
        runs = (
            _deduplicate_tasks(stream)
            .groupBy(*RUN_KEY)
            .agg(latest_run, F.count("*").alias("n_runs"))
        )
        return runs.select(*RUN_KEY, "last.*", "n_runs")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        invalid_df = stream.filter(parse_run_at(F.col("run_at")).isNull())
        quarantine_writer = invalid_df.writeStream.format("parquet").option(
            "path", self.quarantine.uri
        )
        return {**super().writers(stream), "quarantine": quarantine_writer}


class LiveTrends(StreamingTable):
    """Daily growth probability per task, from a stream of draws. The state store holds two counts per row."""

    inputs = ("task_samples",)
    columns = {
        "job_id": "string",
        "task_id": "string",
        **{name: TREND_COLUMNS[name] for name in DAY_KEY},
        "n_draws": "bigint",
        **TREND_COLUMNS,
    }
    keys = [*TASK_KEY, *DAY_KEY]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_growth(growth_counts(stream, self.keys))


class RunSessions(StreamingTable):
    """Model runs sessionized per disease and production date, from a metadata stream.

    A gap longer than ``gap_seconds`` ends a session. A late-arriving task may merge existing sessions.
    """

    inputs = ("task_metadata",)
    columns = {
        "disease": "string",
        "production_date": "date",
        "min_runat": "timestamp",
        "max_runat": "timestamp",
        "n_tasks": "bigint",
    }
    keys = ["disease", "production_date", "min_runat"]
    output_mode = "append"

    def __init__(self, root: Location, gap_seconds: int = 30 * 60):
        super().__init__(root)
        self.gap_seconds = gap_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_tasks(stream)

    def changes(self, batch: DataFrame) -> DataFrame:
        group_keys = ["disease", "production_date"]
        # Tasks in the same time bucket of gap_seconds always share a session. Pre-aggregate them so the
        # window below processes one row per bucket, regardless of the number of tasks.
        buckets = batch.groupBy(
            *group_keys, F.floor(F.unix_seconds("run_at") / self.gap_seconds)
        ).agg(
            F.min("run_at").alias("min_runat"),
            F.max("run_at").alias("max_runat"),
            F.count("*").alias("n_tasks"),
        )
        intervals = buckets.select(*self.columns, F.lit(True).alias("is_new")).union(
            self.read().select("*", F.lit(False))
        )

        start_time_window = Window.partitionBy(*group_keys).orderBy("min_runat")
        previous_end = F.max("max_runat").over(
            start_time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_seconds("min_runat") - F.unix_seconds(previous_end)
        sessions = (
            intervals.withColumn("pause", gap)
            .withColumn(
                "burst",
                F.count_if(F.col("pause") > self.gap_seconds).over(start_time_window),
            )
            .groupBy(*group_keys, "burst")
            .agg(
                F.collect_set("min_runat").alias("starts"),
                F.max("max_runat").alias("max_runat"),
                F.sum("n_tasks").alias("n_tasks"),
                F.max("is_new").alias("is_new"),
            )
        )
        # Sessions are keyed by start time, so emit tombstones for all but the earliest start of a merged session.
        updates = sessions.filter("is_new").withColumn("min_runat", F.explode("starts"))
        return updates.withColumn(
            REMOVED_COL, F.col("min_runat") > F.array_min("starts")
        )


class JobReadiness(StreamingTable):
    """Tracks which jobs have complete output and are ready to merge, from metadata, sample and summary streams."""

    inputs = ("task_metadata", "task_samples", "task_summaries")
    columns = {
        "job_id": "string",
        "n_tasks": "bigint",
        "n_ready": "bigint",
        "n_orphans": "bigint",
        "is_ready": "boolean",
    }
    keys = ["job_id"]
    output_mode = "append"

    def __init__(self, root: Location):
        super().__init__(root)
        seen_key = [*TASK_KEY, "kind"]
        self.seen = KeyedTable(
            root / "seen", dict.fromkeys(seen_key, "string"), seen_key
        )

    def prepare(
        self, metadata: DataFrame, samples: DataFrame, summaries: DataFrame
    ) -> DataFrame:
        """Union the three streams into rows of task key and ``kind``. Unlike a join, a union never buffers rows."""

        def tag_stream(stream: DataFrame, kind: str) -> DataFrame:
            return stream.select(*TASK_KEY, F.lit(kind).alias("kind"))

        return (
            tag_stream(metadata, "metadata")
            .union(tag_stream(samples, "samples"))
            .union(tag_stream(summaries, "summaries"))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(batch.distinct())
        self.seen.upsert(batch_id, deduplicated_df)
        self.table.upsert(batch_id, self.changes(deduplicated_df))

    def changes(self, batch: DataFrame) -> DataFrame:
        kinds = ("metadata", "samples", "summaries")
        tasks = (
            self.seen.read()
            .filter(build_job_filter(batch))
            .groupBy(*TASK_KEY)
            .agg(*[F.max(F.col("kind") == kind).alias(kind) for kind in kinds])
        )
        jobs = tasks.groupBy("job_id").agg(
            F.count_if("metadata").alias("n_tasks"),
            F.count_if(F.least(*kinds)).alias("n_ready"),
            F.count_if(~F.col("metadata")).alias("n_orphans"),
        )
        return jobs.withColumn(
            "is_ready", (F.col("n_tasks") > 0) & (F.col("n_tasks") == F.col("n_ready"))
        )
