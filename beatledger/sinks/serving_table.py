"""Serving tables with one row per result key. Upserts preserve the first-insert time, and rows are never deleted."""

import logging
from abc import ABC, abstractmethod
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.envelopes import MAX_KEY_LENGTH, fits_table
from beatledger.operators.execution import cached
from beatledger.operators.serving import ORDER_COLUMNS, apply_updates, serving_value
from beatledger.schemas import ResultFormat
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable

logger = logging.getLogger(__name__)


class ServingTable(ABC):
    def __init__(self, result: ResultFormat):
        self.result = result
        self.columns = ["id", *result.columns, result.inserted_at]

    @abstractmethod
    def upsert(self, updates: DataFrame) -> None:
        """Upsert rows idempotently, following the semantics described in ``operators.serving``."""

    @abstractmethod
    def read_with_orders(self) -> DataFrame:
        """Read the table, including the ``insert_order`` and ``write_order`` columns."""

    def read(self) -> DataFrame:
        return self.read_with_orders().select(*self.columns)

    def upsert_or_set_aside(
        self, results: DataFrame, quarantine: AppendTable, batch: Batch
    ) -> None:
        """Cast updates to the serving types and upsert them, quarantining rows that exceed the column limits."""
        is_valid = reduce(and_, self._limits())
        with cached(results.select(*self.columns, *ORDER_COLUMNS)) as updates:
            if num_oversized := updates.filter(~is_valid).count():
                logger.warning(
                    "Setting aside %d %ss that are too large for their table",
                    num_oversized,
                    self.result.name,
                )
                quarantine.append(updates.filter(~is_valid), batch)
            self.upsert(
                updates.filter(is_valid).withColumns(
                    {f.name: serving_value(f) for f in self.result.fields}
                )
            )

    def _limits(self) -> list[Column]:
        return [F.length("id") <= MAX_KEY_LENGTH, *map(fits_table, self.result.fields)]


class ParquetServingTable(ServingTable):
    def __init__(self, spark: SparkSession, path: str, result: ResultFormat):
        super().__init__(result)
        columns = [
            "id string",
            *(f"{field.name} {field.serving_type}" for field in result.fields),
            f"{result.inserted_at} timestamp",
            *(f"{name} bigint" for name in ORDER_COLUMNS),
        ]
        # Rollup IDs are prefixed with the month, so a streaming batch only rewrites the buckets of recent months.
        self._table = KeyedTable(
            spark, path, ", ".join(columns), bucket_by=F.substring_index("id", "_", 1)
        )
        self._table.check()

    def upsert(self, updates: DataFrame) -> None:
        self._table.merge(updates, partial(apply_updates, result=self.result))

    def read_with_orders(self) -> DataFrame:
        return self._table.read()

    def _limits(self) -> list[Column]:
        """Return the column constraints without string length checks, since Parquet strings have no length limit."""
        return [
            fits_table(field)
            for field in self.result.fields
            if field.max_length is None
        ]
