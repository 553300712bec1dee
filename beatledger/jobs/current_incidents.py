"""The table of current incidents: one row per ID, upserted from CSV exports."""

from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.execution import broadcast_if_small, materialize
from beatledger.operators.exports import Exports, line_order
from beatledger.operators.records import get_latest_per_incident, fill_null_flags
from beatledger.schemas import CONTENT_COLUMNS, RECORD_SCHEMA
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable, replace_by

_SCHEMA = f"{RECORD_SCHEMA}, outcome string"
_WRITER = "merge"


class CurrentIncidents:
    """Merge-on-read table of the latest record per incident. ``outcome`` is the result of that incident's last upsert.

    A merge appends only the incoming rows, which are applied to the base table at read time. After ``compact_after``
    merges, the changes are compacted into the base table. Its number of ``buckets`` is fixed at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        compact_after: int = 16,
    ):
        self._base = KeyedTable(spark, f"{path}/base", _SCHEMA, "incident_id", buckets)
        self._changes = AppendTable(spark, f"{path}/changes")
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self._base.has(Batch(_WRITER, 0))

    def read(self) -> DataFrame:
        base_df = self._base.read()
        pending_batches = self._pending()
        return (
            replace_by("incident_id")(base_df, self._latest(pending_batches))
            if pending_batches
            else base_df
        )

    def seed(self, records_df: DataFrame) -> None:
        """Seed the table with the latest archived record per ID, marked ``untouched``."""
        latest_df = get_latest_per_incident(
            fill_null_flags(records_df), CONTENT_COLUMNS
        )
        self._write(latest_df.withColumn("outcome", F.lit("untouched")))

    def merge_exports(self, exports: Exports) -> None:
        """Upsert the last accepted line per ID, marked ``inserted``, ``updated`` or ``same``. No rows are deleted."""
        updates_df = materialize(
            get_latest_per_incident(exports.accepted(), CONTENT_COLUMNS, line_order())
        )
        content = F.struct(*CONTENT_COLUMNS)
        old_content = F.col("old")
        matched_df = self.read().join(
            broadcast_if_small(updates_df.select("incident_id")),
            "incident_id",
            "left_semi",
        )
        outcome = (
            F.when(old_content.isNull(), "inserted")
            .when(old_content == content, "same")
            .otherwise("updated")
        )
        joined_df = updates_df.join(
            matched_df.select("incident_id", content.alias("old")),
            "incident_id",
            "left",
        )
        self._write(joined_df.withColumn("outcome", outcome).drop("old"))

    def compact(self) -> None:
        """Merge pending change batches into the base table."""
        if pending_batches := self._pending():
            self._base.merge(
                self._latest(pending_batches),
                replace_by("incident_id"),
                pending_batches[-1],
            )

    def _write(self, df: DataFrame) -> None:
        if not self.exists():
            self._base.merge(df, replace_by("incident_id"), Batch(_WRITER, 0))
            return
        pending_count = len(self._pending()) + 1
        self._changes.append(
            df, Batch(_WRITER, self._base.last_applied(_WRITER) + pending_count)
        )
        if pending_count >= self._compact_after:
            self.compact()

    def _pending(self) -> list[Batch]:
        next_batches = (
            Batch(_WRITER, batch_id)
            for batch_id in count(self._base.last_applied(_WRITER) + 1)
        )
        return list(takewhile(self._changes.has, next_batches))

    def _latest(self, batches: list[Batch]) -> DataFrame:
        change_dfs = (
            self._changes.read_batch(batch, _SCHEMA).withColumn(
                "seq", F.lit(batch.number)
            )
            for batch in batches
        )
        return get_latest_per_incident(
            reduce(DataFrame.union, change_dfs), [*CONTENT_COLUMNS, "outcome"]
        )
