"""Backtest a streaming job by replaying a recorded topic in batches based on receipt time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.times import window_start_from_index, window_index
from beatledger.sources.topics import FolderTopic, Topic
from beatledger.storage import StoragePath, new_staging_name
from beatledger.streaming.run import StreamRun


class Deliveries:
    """Recorded messages partitioned by ``received_at`` into one delivery per epoch-aligned window of ``days`` days.

    As in any topic, ``seq`` is the arrival order. It is reassigned to increase across deliveries while preserving the
    order within each one.
    """

    def __init__(self, messages: DataFrame, days: int, folder: str):
        period = window_index("received_at", days)
        min_seq, max_seq, first_period = (
            messages.agg(F.min("seq"), F.max("seq"), F.min(period)).fillna(0).first()
        )
        self._spark = messages.sparkSession
        self._folder = StoragePath(messages.sparkSession, folder)
        self._days = days
        self._first = first_period
        self._span = max_seq - min_seq + 1
        self._numbered = messages.withColumn(
            "delivery", period - first_period
        ).withColumn("seq", F.col("delivery") * self._span + (F.col("seq") - min_seq))

    def feed(self, start_query: Callable[[Topic, StreamRun], StreamingQuery]) -> None:
        """Start a query, replay the deliveries one at a time, then stop it. An interrupted replay can be resumed."""
        pending_dir = self._folder / "waiting"
        source_dir = self._folder / "arrived"
        if not pending_dir.exists():
            staging_dir = self._folder / new_staging_name()
            self._numbered.hint("rebalance", "delivery").write.partitionBy(
                "delivery"
            ).parquet(str(staging_dir))
            staging_dir.rename(pending_dir)
        source_dir.make_folder()

        run = StreamRun(str(self._folder / "checkpoint"), interval="0 seconds")
        query = start_query(FolderTopic(self._spark, str(source_dir)), run)
        try:
            query.processAllAvailable()
            for name in sorted(
                pending_dir.names(),
                key=lambda name: int(name.removeprefix("delivery=")),
            ):
                (pending_dir / name).rename(source_dir / name)
                # Wait twice: the first call can return early if a directory listing started just before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    def start_of(self, seq: Column) -> Column:
        """Return the window start of the delivery that contains the given ``seq``."""
        return window_start_from_index(
            self._first + F.call_function("div", seq, F.lit(self._span)), self._days
        )
