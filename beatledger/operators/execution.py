"""Helpers that control Spark evaluation: expression reuse, checkpointing, caching and broadcasting."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatledger.session import get_shared_folder

BROADCAST_LIMIT_BYTES = 64 * 2**20
MAX_SKETCH_PARTITIONS = 4_096


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into every filter on it, which doubles the cost of a parse-heavy
    scan. Wrapping it in a generator prevents inlining and still allows predicate pushdown on other columns.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if its estimated size is within ``limit_bytes``.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) handles skew. Estimating the size triggers
    a job, so ``materialize`` expensive inputs first.
    """
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= limit_bytes else rows


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery."""
    return rows.agg(aggregate).scalar()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows, such as settings or fitted parameters, in the query plan so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    column_values = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, column_values)), names=struct_type.names), struct_type
    )


def read_parquet_or_empty(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: bool
) -> DataFrame:
    """Read Parquet with the given schema. With no paths, return an empty relation that the optimizer can prune."""
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count of a very large scan, because each task sends a full sketch to a single merge task."""
    return rows.coalesce(MAX_SKETCH_PARTITIONS)
