"""An append-only Parquet table with exactly-once batch writes."""

import uuid
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatledger.operators.execution import read_parquet_or_empty
from beatledger.storage import UNLIMITED_FILE_AGE_OPTIONS, StoragePath, new_staging_name


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase per writer and are reused only for retries."""

    writer: str
    number: int = 0

    @classmethod
    def one_off(cls) -> Self:
        return cls(uuid.uuid4().hex)


class AppendTable:
    """A Parquet table stored as one subfolder per batch.

    Spark's file sink covers plain append-mode streams. This table also supports ``foreachBatch`` and batch jobs.
    It writes to a hidden staging path and commits by renaming, so, like checkpoints, it requires atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = StoragePath(spark, path)

    def has(self, batch: Batch) -> bool:
        return self._folder(batch).exists()

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows, unless this batch is already committed."""
        if self.has(batch):
            # A stateful stream commits state only when the batch is evaluated, so run it and discard the output.
            df.write.format("noop").mode("append").save()
            return
        staging_path = self._path / new_staging_name()
        df.write.parquet(str(staging_path))
        staging_path.rename(self._folder(batch))

    def read(self, schema: str) -> DataFrame:
        paths = [str(self._path)] if self._path.exists() else []
        return read_parquet_or_empty(
            self._spark, paths, schema, recursiveFileLookup=True
        )

    def read_stream(self, schema: StructType | str) -> DataFrame:
        self._path.make_folder()
        reader = self._spark.readStream.schema(schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(str(self._path), recursiveFileLookup=True)

    def read_batch(self, batch: Batch, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(str(self._folder(batch)))

    def _folder(self, batch: Batch) -> StoragePath:
        return self._path / f"batch-{batch.writer}-{batch.number:010d}"
