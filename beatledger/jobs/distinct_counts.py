"""Approximate distinct incident counts, alongside record counts, from stored, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.measures import sum_columns
from beatledger.functions.times import format_month, utc_month
from beatledger.operators.records import filter_non_blank_ids
from beatledger.sinks.append_table import AppendTable, Batch

# 2**14 registers: about 8 KB per sketch, for a standard error of 0.8 percent.
HLL_PRECISION = 14

_SCHEMA = "year_month string, district string, record_count bigint, sketch binary"


class IncidentSketches:
    """One HyperLogLog sketch of incident IDs per month, district and load."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path)

    def add(self, incidents_df: DataFrame, batch: Batch) -> None:
        """Append sketches for a batch of countable incidents, unless the batch has already been written."""
        sketches_df = (
            filter_non_blank_ids(incidents_df)
            .groupBy(utc_month("event_time").alias("month"), "district")
            .agg(
                F.count("*").alias("record_count"),
                F.hll_sketch_agg("incident_id", HLL_PRECISION).alias("sketch"),
            )
        )
        self._table.append(
            sketches_df.withColumn("year_month", format_month(F.col("month"))).drop(
                "month"
            ),
            batch,
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct incidents over a cube of month and district. Rolled-up dimensions are null."""
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
            "incident_estimate"
        )
        return (
            self._table.read(_SCHEMA)
            .cube("year_month", "district")
            .agg(*sum_columns("record_count"), estimate)
        )
