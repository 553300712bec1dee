"""Keyed message topics, backed by Kafka or by a Parquet directory.

Both backends expose ``seq``, ``received_at``, ``msg_partition``, ``msg_key`` and ``msg_value``. ``seq`` defines the
message order within a key. Options, such as micro-batch size limits, are passed through to Spark.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.execution import materialize
from beatledger.schemas import MESSAGE_SCHEMA
from beatledger.session import parallelism, new_work_folder
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.storage import UNLIMITED_FILE_AGE_OPTIONS, StoragePath

KAFKA_SCHEME = "kafka://"
FOLDER_PARTITIONS = 3
MESSAGES_PER_SEND = 50_000_000


class Topic(ABC):
    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream the topic from the earliest message."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch: Batch) -> DataFrame:
        """Publish ``msg_key`` and ``msg_value``, preserving ``seq`` order within each key.

        Returns a materialized copy of the batch that can be read without recomputation.
        """


class FolderTopic(Topic):
    """Parquet-backed topic with atomic, exactly-once batch writes. Extra columns are kept, like message headers."""

    def __init__(self, spark: SparkSession, path: str, **options: str):
        self._spark = spark
        self.options = options
        self._path = StoragePath(spark, path)
        self._table = AppendTable(spark, path)

    def read(self, extra_schema: str = "") -> DataFrame:
        """Read all published messages, including any columns declared in the ``extra_schema`` DDL string."""
        return self._table.read(", ".join(filter(None, [MESSAGE_SCHEMA, extra_schema])))

    def read_stream(self) -> DataFrame:
        if not self._path.exists():
            raise FileNotFoundError(f"No topic at {self._path}")
        # The file stream source only accepts a single file if it is given as a glob pattern.
        parent, _, name = str(self._path).rpartition("/")
        location = f"{parent}/{{{name}}}" if self._path.is_file() else str(self._path)
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS | self.options
        )
        return reader.parquet(location, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, batch: Batch) -> DataFrame:
        metadata_columns = {
            "received_at": F.current_timestamp(),
            "msg_partition": F.pmod(F.hash("msg_key"), F.lit(FOLDER_PARTITIONS)),
        }
        missing_columns = {
            name: column
            for name, column in metadata_columns.items()
            if name not in messages.columns
        }
        seq = F.col("seq") + self._first_seq(batch.writer)
        self._table.append(messages.withColumns({"seq": seq, **missing_columns}), batch)
        return self._table.read_batch(batch, messages.schema)

    def _first_seq(self, writer: str) -> int:
        """Return the writer's base offset: one past the highest ``seq`` at first publish, persisted across restarts."""
        offset_file = self._path / f"_writers/{writer}"
        if not offset_file.exists():
            max_seq = (
                self.read().agg(F.max("seq")).first()[0] if self._path.names() else None
            )
            offset_file.write_text("0" if max_seq is None else str(max_seq + 1))
        return int(offset_file.read_text())


class KafkaTopic(Topic):
    """Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka`` package."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ):
        self._spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def read_stream(self) -> DataFrame:
        # Without ``minPartitions``, each Kafka partition would be decoded by a single task, regardless of skew.
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": parallelism(self._spark),
        }
        return from_kafka_rows(
            self._spark.readStream.format("kafka")
            .options(**defaults | self.options)
            .load()
        )

    def publish(self, messages: DataFrame, batch: Batch) -> DataFrame:
        materialized = materialize(messages)
        for chunk in split_by_seq_range(materialized):
            to_kafka_rows(chunk).write.format("kafka").options(
                topic=self.name, **self.options
            ).save()
        return materialized


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map Kafka columns to the message schema. Each key belongs to one partition, so offsets give per-key ordering."""
    return df.select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def split_by_seq_range(
    messages: DataFrame, messages_each: int = MESSAGES_PER_SEND
) -> Iterator[DataFrame]:
    """Split materialized messages into consecutive ``seq`` ranges.

    This limits how many messages the task for a hot key has to sort, and how many it may resend on retry.
    """
    num_ranges = math.ceil(messages.count() / messages_each)
    if num_ranges <= 1:
        yield messages
        return
    spark = messages.sparkSession
    staging_dir = StoragePath(spark, new_work_folder(spark, "outbox"))
    range_id = F.format_string("%09d", F.spark_partition_id())
    messages.repartitionByRange(num_ranges, "seq").withColumn(
        "range", range_id
    ).write.partitionBy("range").parquet(str(staging_dir))
    for name in staging_dir.names():
        yield spark.read.schema(messages.schema).parquet(str(staging_dir / name))
    staging_dir.remove()


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Build Kafka rows partitioned by key and sorted by ``seq``. Per-key ordering requires one producer per key."""
    ordered = messages.repartition("msg_key").sortWithinPartitions("seq")
    return ordered.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/topic`` or a directory path. Both accept a ``?option=value&...`` suffix."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location, **options)
    bootstrap_servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(
            f"A Kafka address looks like kafka://host:port/topic, not {location}"
        )
    return KafkaTopic(spark, bootstrap_servers, name, **options)
