"""Parquet table with merge support, for clusters without a table format that provides ``MERGE``."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatledger.operators.execution import cached, read_parquet_or_empty
from beatledger.session import parallelism
from beatledger.sinks.append_table import Batch
from beatledger.storage import StoragePath

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

VERSIONS_KEPT = 20
MAX_BUCKETS = 4_096


@dataclass(frozen=True)
class _Snapshot:
    """Metadata for a committed table version: each bucket's directory and each writer's last applied batch."""

    schema: str
    bucket_count: int
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, table_path: StoragePath) -> Self | None:
        file_names = (table_path / "versions").names()
        return (
            cls(**json.loads((table_path / f"versions/{file_names[-1]}").read_text()))
            if file_names
            else None
        )

    @property
    def file_name(self) -> str:
        return f"versions/{self.number:012d}.json"

    def has(self, batch: Batch) -> bool:
        return self.applied.get(batch.writer, -1) >= batch.number


class KeyedTable:
    """Fixed-schema table, hash-bucketed by ``bucket_by``, which must be equal for all rows with the same key.

    Merges are copy-on-write: affected buckets are rewritten, then committed with the batch ID in one small snapshot
    file. This makes merges atomic and allows replayed batches to be detected. Bucketing by time period limits a
    streaming batch to the few buckets of recent periods. Concurrent writers are not supported. ``buckets`` sets the
    bucket count of a new table and defaults to the session's parallelism, capped at ``MAX_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Column | str,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = StoragePath(spark, path)
        self._schema = schema
        self._bucket_by = bucket_by
        self._buckets = buckets or min(parallelism(spark), MAX_BUCKETS)
        self._written: set[str] = set()
        self._recent: deque[_Snapshot] = deque(maxlen=VERSIONS_KEPT)

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table has never been written."""
        return self._read_folders(self._current().folders.values())

    def has(self, batch: Batch) -> bool:
        return self._current().has(batch)

    def last_applied(self, writer: str) -> int:
        """Return the writer's last applied batch number, or -1 if there is none."""
        return self._current().applied.get(writer, -1)

    def check(self) -> None:
        """Make it an error if the folder holds a table with other columns, or anything else."""
        self._current()
        if unexpected := set(self._path.names()) - {"data", "versions"}:
            raise ValueError(
                f"The folder {self._path} holds something other than a keyed table: {min(unexpected)}"
            )

    def merge(
        self, changes: DataFrame, combine: CombineFn, batch: Batch | None = None
    ) -> None:
        """Rewrite the buckets affected by ``changes`` with ``combine(existing_rows, changes)``.

        Pass ``batch`` if the merge is not idempotent, so that an already applied batch is skipped.
        """
        snapshot = self._current()
        if batch and snapshot.has(batch):
            return
        bucket = F.pmod(
            F.xxhash64(self._bucket_by), F.lit(snapshot.bucket_count)
        ).alias("bucket")
        if not snapshot.folders:
            self._commit(
                snapshot,
                self._write(combine(self._read_folders([]), changes), bucket),
                batch,
            )
            return
        with cached(changes):
            # Collects at most one row per bucket to the driver.
            affected = {
                f"bucket={row.bucket}"
                for row in changes.select(bucket).distinct().collect()
            }
            if affected:
                existing = self._read_folders(
                    folder
                    for name, folder in snapshot.folders.items()
                    if name in affected
                )
                unaffected = {
                    name: folder
                    for name, folder in snapshot.folders.items()
                    if name not in affected
                }
                self._commit(
                    snapshot,
                    unaffected | self._write(combine(existing, changes), bucket),
                    batch,
                )

    def _current(self) -> _Snapshot:
        snapshot = _Snapshot.latest(self._path) or _Snapshot(
            self._schema, self._buckets
        )
        if snapshot.schema != self._schema:
            raise ValueError(
                f"The table at {self._path} has other columns: {snapshot.schema}"
            )
        return snapshot

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        return read_parquet_or_empty(
            self._spark, [f"{self._path}/{folder}" for folder in folders], self._schema
        )

    def _write(self, df: DataFrame, bucket: Column) -> dict[str, str]:
        data_dir = f"data/{uuid.uuid4().hex}"
        target = self._path / data_dir
        schema = StructType.fromDDL(self._schema)
        typed_df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema), bucket
        )
        typed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            str(target)
        )
        self._written.add(data_dir)
        return {
            bucket_name: f"{data_dir}/{bucket_name}" for bucket_name in target.names()
        }

    def _commit(
        self, base: _Snapshot, folders: dict[str, str], batch: Batch | None
    ) -> None:
        applied = base.applied | ({batch.writer: batch.number} if batch else {})
        snapshot = replace(
            base, number=base.number + 1, folders=folders, applied=applied
        )
        (self._path / snapshot.file_name).write_text(json.dumps(asdict(snapshot)))
        self._written.add(snapshot.file_name)
        self._recent.append(snapshot)
        self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        """Delete files this instance wrote that no retained snapshot references. Files from earlier runs are kept."""
        referenced = {snapshot.file_name for snapshot in self._recent}
        referenced |= {
            folder.rpartition("/")[0]
            for snapshot in self._recent
            for folder in snapshot.folders.values()
        }
        for name in self._written - referenced:
            (self._path / name).remove()
        self._written &= referenced


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the ``KeyedTable`` at ``path``, using its stored schema."""
    snapshot = _Snapshot.latest(StoragePath(spark, path))
    if snapshot is None:
        raise FileNotFoundError(f"No keyed table at {path}")
    return read_parquet_or_empty(
        spark,
        [f"{path}/{folder}" for folder in snapshot.folders.values()],
        snapshot.schema,
    )


def reduce_by(keys: Iterable[str], *aggregates: Column) -> CombineFn:
    """Return a combine function that unions existing rows with the changes and aggregates by key."""
    return (
        lambda existing, changes: existing.unionByName(changes)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def replace_by(*keys: str) -> CombineFn:
    """Return a combine function that upserts the changes, replacing all existing rows with matching keys."""
    return lambda existing, changes: existing.join(
        changes, list(keys), "left_anti"
    ).unionByName(changes)
