"""A stored rollup updated incrementally with each load, without recomputing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.measures import (
    ROLLUP_COUNTS,
    ROLLUP_COUNTS_SCHEMA,
    build_rollup_aggregates,
    sum_columns,
)
from beatledger.functions.times import utc_year
from beatledger.operators.execution import materialize
from beatledger.operators.rollups import ROLLUP_KEY, with_rollup_window
from beatledger.sinks.append_table import Batch
from beatledger.sinks.keyed_table import KeyedTable, reduce_by

_SCHEMA = (
    f"window_start timestamp, primary_description string, district string, {ROLLUP_COUNTS_SCHEMA}, "
    "first_load int, last_load int"
)


class IncrementalRollup:
    """30-day counts, with the first and last load that contributed to each row.

    A load's counts are committed atomically with its commit marker, so each load is applied exactly once despite
    retries or failures. Late records are added to their original event-time window.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, bucket_by="window_start")

    def read(self) -> DataFrame:
        return self._table.read()

    def add_load(self, incidents_df: DataFrame, load_id: int) -> None:
        """Aggregate countable, enriched incidents and merge their counts under the given load ID."""
        self._add_counts(
            _aggregate_by_load(incidents_df.withColumn("load", F.lit(load_id))), load_id
        )

    def add_yearly_loads(self, incidents_df: DataFrame) -> None:
        """Apply one load per UTC year of ``received_at``, oldest first, scanning the incidents only once."""
        counts_df = materialize(
            _aggregate_by_load(incidents_df.withColumn("load", utc_year("received_at")))
        )
        for year in sorted(counts_df.agg(F.collect_set("load")).first()[0]):
            self._add_counts(counts_df.filter(F.col("load") == year), year)

    def _add_counts(self, counts_df: DataFrame, load_id: int) -> None:
        merge_counts = reduce_by(
            ROLLUP_KEY,
            *sum_columns(*ROLLUP_COUNTS),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        changes_df = counts_df.withColumn("last_load", F.col("load")).withColumnRenamed(
            "load", "first_load"
        )
        self._table.merge(changes_df, merge_counts, Batch(f"load-{load_id}"))


def _aggregate_by_load(incidents_df: DataFrame) -> DataFrame:
    return (
        with_rollup_window(incidents_df)
        .groupBy("load", *ROLLUP_KEY)
        .agg(*build_rollup_aggregates())
    )
