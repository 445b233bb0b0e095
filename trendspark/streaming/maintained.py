"""Shared components for streaming jobs: a file source, checkpointing, and one upsert per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendspark.sources.locations import Location
from trendspark.sources.schemas import Columns, to_ddl
from trendspark.sources.versions import KeyedTable


def read_parquet_stream(
    source_dir: Location, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, searching subfolders recursively."""
    reader = source_dir.spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir.pattern)


class StreamingTable:
    """A table updated incrementally from a stream. The table and its checkpoints are both stored under ``root``.

    Micro-batch n is committed as table version n. Spark replays an incomplete batch with the same batch ID,
    and the table skips versions that are already committed, so each batch is applied exactly once.
    """

    inputs: tuple[str, ...]
    columns: Columns
    keys: list[str]
    output_mode = "update"

    def __init__(self, root: Location):
        self.root = root
        self.table = KeyedTable(root / "table", self.columns, self.keys)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, given one stream per name in ``inputs``."""
        (stream,) = streams
        return stream

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of :meth:`prepare`'s output."""
        return batch

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_id, self.changes(batch)):
            # A replayed batch must still be fully consumed, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint folder name."""
        upsert_writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
        )
        return {"table": upsert_writer}

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries with trigger interval ``every``. If it is None, process available data and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return [
            writer.option("checkpointLocation", (self.root / "progress" / name).uri)
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Call :meth:`start` and await termination. If a query fails, stop the others and propagate the error."""
        queries = self.start(*streams, every=every)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        return self.table.read()
