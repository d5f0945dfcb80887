"""Shared streaming utilities: on-demand and scheduled triggers, and exactly-once batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sunward.session import default_settings
from sunward.sources.scratch import ScratchDirectory
from sunward.sources.tables import VersionedTable

# Use the RocksDB state store unless the session overrides it, so state does not have to fit in the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming writers and a function that reads their output.

    A job's checkpoint and tables share one folder and must be kept together. Rebuild the job with
    the same folder to resume it, or with a new folder to start from scratch.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def run_once(self) -> None:
        """Process all available data, then stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def start(self, every: str = "1440 minutes") -> list[StreamingQuery]:
        """Start the queries in the background, triggering one batch immediately and then one per interval."""
        return self._start(processingTime=every)

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return [writer.trigger(**trigger).start() for writer in self.writers]


def create_foreach_batch_job(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], object],
    read_result: Callable[[], DataFrame],
    store_batch: bool = True,
) -> StreamJob:
    """Create a job that calls `process_batch(batch_df, batch_label)` for each batch of new or updated rows.

    After a failure, Spark replays the batch with the same label, so table writes that use the label are applied
    exactly once. By default the batch is materialized and read back in the caller's session. This runs stateful
    operators once however often `process_batch` reads the batch, and enables adaptive query execution, which
    Spark disables in a stateful stream's own session. A plain scan of a feed can set `store_batch=False`.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(spark, "batch") as scratch:
            process_batch(
                scratch.store(batch_df) if store_batch else batch_df,
                f"batch-{batch_id}",
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    return StreamJob(
        spark,
        [writer.option("checkpointLocation", f"{folder}/checkpoint")],
        read_result,
    )


def add_to_totals(
    totals: VersionedTable, deltas: DataFrame, keys: Sequence[str], batch_label: str
) -> None:
    """Add `deltas` to the running totals for each key. `deltas` must have the same columns as `totals`."""
    sums = [F.sum(name).alias(name) for name in totals.schema.names if name not in keys]
    totals.replace(
        totals.read().unionByName(deltas).groupBy(*keys).agg(*sums), batch_label
    )
