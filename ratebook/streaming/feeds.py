"""Helpers for reading file streams and committing their micro-batches."""

import functools
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ratebook.schemas import Table
from ratebook.sources.scratch import scratch_scope
from ratebook.sources.warehouse import Replace, Warehouse, Write

Commit = Callable[..., None]


@dataclass(frozen=True)
class Feed:
    """A streaming source folder of incoming Parquet files, with one subfolder per table.

    By default, a stream processes the available files and stops. Set ``interval`` (for example
    ``"5 minutes"``) to keep it running with a processing-time trigger.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        return self._reader().schema(table.schema).parquet(self.path(table))

    def ticks(self) -> DataFrame:
        """Return a heartbeat stream of one row per trigger, to run work even without new data."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return rate_reader.load(rowsPerBatch=1, numPartitions=1)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        build_writes: Callable[[DataFrame], Sequence[Write]],
    ) -> StreamingQuery:
        """Start a stream that commits the result of ``build_writes`` for each micro-batch."""
        return self.start_job(
            name,
            stream_df,
            warehouse,
            lambda batch_df, commit: commit(*build_writes(batch_df)),
        )

    def start_job(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        batch_handler: Callable[[DataFrame, Commit], None],
    ) -> StreamingQuery:
        """Start a stream that calls ``batch_handler`` with each micro-batch and a commit function.

        All state is stored in warehouse tables. There is no watermark, so late data is never
        dropped. The batch ID is committed with the writes, so replays after a restart are
        idempotent. The checkpoint is stored in the warehouse because the two must stay in sync.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > warehouse.last_batch(name):
                with scratch_scope(self.spark):
                    batch_handler(
                        batch_df,
                        functools.partial(warehouse.commit, batches={name: batch_id}),
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )

    def _reader(self) -> DataStreamReader:
        # By default Spark skips files a week older than the newest, but every file must be read.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader


def upsert(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    aggregates: Sequence[Column],
    partitions: Collection[int] | None = None,
) -> Replace:
    """Build a write that merges new and existing rows by key within the affected partitions.

    The aggregates must produce the table's non-key columns and be associative.
    """
    combined_df = warehouse.read(table, partitions).unionByName(
        updates_df.select(*table.columns)
    )
    return Replace(table, combined_df.groupBy(*table.key).agg(*aggregates), partitions)
