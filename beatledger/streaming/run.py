"""Start streaming queries with a checkpoint, a trigger and the Spark settings their semantics depend on."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beatledger.session import SMALL_SPLIT_CONF, parallelism, session_settings
from beatledger.sinks.append_table import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

# Use RocksDB for state that grows with the number of records or addresses and must stay off the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Emit(StrEnum):
    """When to publish a window's result: after every update (``early``) or once when the window closes (``final``)."""

    EARLY = "early"
    FINAL = "final"

    @property
    def output_mode(self) -> str:
        return "update" if self is Emit.EARLY else "append"


class Service:
    """Streaming queries that are started, awaited and stopped together. If one fails, all are stopped."""

    def __init__(self, query_factories: Iterable[Callable[[], StreamingQuery]]):
        self.queries: list[StreamingQuery] = []
        with ExitStack() as cleanup_stack:
            cleanup_stack.callback(self.stop)
            self.queries.extend(start_query() for start_query in query_factories)
            cleanup_stack.pop_all()

    def awaitTermination(self) -> None:
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"10 seconds"``, the query runs until stopped. Without one, it uses the
    ``availableNow`` trigger to process all available data as a single backlog, in which no rows are late, then stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> Self:
        """Return a copy with the same trigger and its own checkpoint subdirectory, for jobs with multiple queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def chain(
        self, upstream_query: StreamingQuery, start_reader: Callable[[], StreamingQuery]
    ) -> StreamingQuery | Service:
        """Start a downstream query: concurrently if ``interval`` is set, otherwise after the upstream query ends."""
        if self.interval:
            return Service([lambda: upstream_query, start_reader])
        upstream_query.awaitTermination()
        return start_reader()

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query, calling ``handler`` with each micro-batch and an identifier that is stable across retries."""
        spark = stream_df.sparkSession

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        defaults = {
            **SMALL_SPLIT_CONF,
            "spark.sql.shuffle.partitions": str(parallelism(spark)),
            # Allowing multiple stateful operators would accept late rows for one batch after their window closed.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            # No-data micro-batches are only useful in append mode, where closing a window emits output.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ),
        }
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        with session_settings(spark, {**defaults, **(settings or {})}):
            return writer.option("checkpointLocation", self.checkpoint).start()
