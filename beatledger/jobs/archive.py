"""Archive of validated, enriched incidents, partitioned by month so downstream jobs can prune partitions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.measures import sum_columns
from beatledger.functions.times import year_month
from beatledger.operators.codes import enrich
from beatledger.operators.execution import read_parquet_or_empty
from beatledger.operators.records import OK, validate
from beatledger.schemas import RECORD_COLUMNS, TABLE_SCHEMAS
from beatledger.storage import StoragePath, new_staging_name

QUARANTINE_LABEL = "quarantine"

_INCIDENT_COLUMNS = ("seq", "received_at", *RECORD_COLUMNS)
_ADDED_COLUMNS = {
    "event_time": "timestamp",
    "primary_description": "string",
    "is_index": "boolean",
    "year_month": "string",
}


class IncidentArchive:
    """A plain Parquet table partitioned by ``year_month`` under ``<path>/incidents``.

    Rejected records go to ``<path>/quarantine``. Overwritten partitions are backed up under ``<path>/replaced`` so
    that a bad load can be rolled back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._table = self._root / "incidents"
        self._quarantine = self._root / "quarantine"

    def write(self, records_df: DataFrame, codes_df: DataFrame) -> None:
        """Overwrite only the affected month partitions, and quarantine each newly rejected record once."""
        reason = F.coalesce(
            F.nullif("loader_verdict", F.lit(OK)),
            F.nullif("analytics_verdict", F.lit(OK)),
        )
        validated_df = validate(records_df).withColumn("reason", reason)

        accepted_df = validated_df.filter(F.col("reason").isNull()).withColumn(
            "year_month", year_month("event_time")
        )
        self._replace_months(
            enrich(accepted_df, codes_df).select(*_INCIDENT_COLUMNS, *_ADDED_COLUMNS)
        )

        rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
            *_INCIDENT_COLUMNS, "reason"
        )
        rejected_df.join(self.quarantined(), "seq", "left_anti").write.parquet(
            str(self._quarantine), mode="append"
        )

    def read(self) -> DataFrame:
        return self._read(
            self._table,
            ", ".join(
                f"{name} {sql_type}" for name, sql_type in _ADDED_COLUMNS.items()
            ),
        )

    def quarantined(self) -> DataFrame:
        return self._read(self._quarantine, "reason string")

    def summary(self) -> DataFrame:
        """Return summary statistics per archived month, plus one row with the quarantined record count."""
        monthly_stats_df = (
            self.read()
            .groupBy("year_month", "district")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if("is_index").alias("index_crimes"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
            .groupBy("year_month")
            .agg(
                *sum_columns("record_count", "index_crimes"),
                F.count("*").alias("district_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        quarantine_count_df = self.quarantined().agg(
            F.lit(QUARANTINE_LABEL).alias("year_month"),
            F.count("*").alias("record_count"),
        )
        return monthly_stats_df.unionByName(
            quarantine_count_df, allowMissingColumns=True
        )

    def _replace_months(self, df: DataFrame) -> None:
        staging_dir = self._root / new_staging_name()
        # Rebalance to avoid small files and to split any month that is too large for one task.
        df.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(
            str(staging_dir)
        )

        backup_dir = self._root / f"replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        self._table.make_folder()
        for partition in staging_dir.names():
            if (self._table / partition).exists():
                backup_dir.make_folder()
                (self._table / partition).rename(backup_dir / partition)
            (staging_dir / partition).rename(self._table / partition)
        staging_dir.remove()

    def _read(self, folder: StoragePath, extra_schema: str) -> DataFrame:
        paths = [str(folder)] if folder.names() else []
        return read_parquet_or_empty(
            self._spark, paths, f"{TABLE_SCHEMAS['incidents']}, {extra_schema}"
        )
