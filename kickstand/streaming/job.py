"""Base classes for streaming jobs: query lifecycle and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kickstand.session import temporary_settings
from kickstand.sources.folders import Folder
from kickstand.sources.tables import NumberedFolders
from kickstand.streaming.change_log import ChangeLog

# No job has a watermark, so Spark never drops late records and no-data batches have no effect.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# For state that grows with the feed: keep it on disk and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """One or more streaming queries that store results and checkpoints in a target folder."""

    settings: Mapping[str, str] = {}

    def __init__(self, source: DataFrame, target: str) -> None:
        self.spark = source.sparkSession
        self.target = Folder(self.spark, target)
        self.batches = NumberedFolders(self.spark, target, "batch")

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result. Safe to call while the job is running."""

    def start(self, every: str | None = "1 minute") -> list[StreamingQuery]:
        """Start the queries with trigger interval `every`. If None, process only available input."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoints = self.target / "_checkpoints"
        with temporary_settings(self.spark, {**_STREAM_SETTINGS, **self.settings}):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(checkpoints / name).path
                )
                for name, writer in self.writers().items()
            ]

    def run(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        queries = self.start(every=None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Append to a Parquet table via Spark's file sink, whose commit log prevents duplicates."""
        return df.writeStream.format("parquet").option(
            "path", (self.target / name).path
        )

    def _read_appended(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet((self.target / name).path)

    def _publish_batches(
        self, df: DataFrame, write_batch: Callable[[DataFrame, Folder, int], object]
    ) -> DataStreamWriter:
        """Write each batch's new or updated rows to a `batch=N` folder using `write_batch`."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.batches[batch_id].exists():
                # Replayed after a restart. The batch must still run so that its state is committed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.batches[batch_id].publish() as staging:
                write_batch(batch_df, staging, batch_id)

        return df.writeStream.outputMode("update").foreachBatch(publish_batch)

    def _published(self, name: str) -> int:
        """Count the batches published by the named query, without listing their folders.

        Spark keeps only the latest commits, and at most one batch is published but not committed.
        """
        commits = (self.target / "_checkpoints" / name / "commits").names()
        committed_count = (
            max((int(entry) for entry in commits if entry.isdigit()), default=-1) + 1
        )
        return committed_count + self.batches[committed_count].exists()


class RunningTotals(StreamJob):
    """A job that stores partial aggregates per batch and merges them on read.

    `records` has one row per input record. `measures` maps each column to an aggregate function
    that can also merge its own partial results, such as sum or min. The other columns form the
    grouping key. The stream is stateless, so records may arrive in any order and at any time.
    """

    def __init__(
        self,
        records: DataFrame,
        measures: Mapping[str, Callable[[str], Column]],
        target: str,
    ) -> None:
        super().__init__(records, target)
        keys = [name for name in records.columns if name not in measures]

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in measures.items())
            return df.groupBy(*keys).agg(*agg_exprs)

        self._contributions = records
        self._log = ChangeLog(
            self.batches, "totals", aggregate_by_key(records).schema, aggregate_by_key
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        def write_batch(batch_df: DataFrame, staging: Folder, batch_id: int) -> None:
            self._log.append(self._log.merge(batch_df), staging, batch_id)

        return {"totals": self._publish_batches(self._contributions, write_batch)}

    def result(self) -> DataFrame:
        return self._log.merge(self._log.entries(self._published("totals")))
