"""Upserts into serving tables by message key, and reports on those tables.

An update has ``id``, the result's columns, its first-insert time and two ordering columns: a row takes its values from
the update with the highest ``write_order``, and its first-insert time from the one with the lowest ``insert_order``.
Merging on these columns instead of processing time makes upserts idempotent across replays, batches and restarts.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.operators.envelopes import get_valid_messages
from beatledger.operators.execution import materialize
from beatledger.operators.ordering import OrderedGroups, previous_row
from beatledger.schemas import PayloadField, ResultFormat

ORDER_COLUMNS = ("insert_order", "write_order")
WRITE_OUTCOMES = ("rejected", "inserted", "unchanged", "updated")
LATEST_ROW_COUNT = 5


def serving_value(field: PayloadField) -> Column:
    """Cast a result column to its serving type. Percentages pass through single precision to match their wire type."""
    value = F.col(field.name)
    if field.wire_type == "float":
        value = value.cast("float").cast("double")
    return value.cast(field.serving_type).alias(field.name)


def parse_message_updates(messages: DataFrame, result: ResultFormat) -> DataFrame:
    """Convert a result topic's valid messages to updates. Invalid messages are ignored; no message deletes a row."""
    return to_updates(get_valid_messages(messages, result), result)


def to_updates(valid_messages: DataFrame, result: ResultFormat) -> DataFrame:
    return valid_messages.select(
        F.col("msg_key").alias("id"),
        *map(serving_value, result.fields),
        F.col("received_at").alias(result.inserted_at),
        *(F.col("seq").alias(order) for order in ORDER_COLUMNS),
    )


def classify_write_outcomes(
    parsed: DataFrame, stored: DataFrame, result: ResultFormat
) -> DataFrame:
    """Classify the ``outcome`` of upserting each parsed message in ``seq`` order. The messages must be distinct."""
    metadata_cols = ["seq", "msg_partition", "received_at"]
    values = F.struct(*map(serving_value, result.fields)).alias("values")
    valid_messages = parsed.filter(F.col("reason").isNull()).select(
        *metadata_cols, F.col("msg_key").alias("id"), values
    )
    old_values = F.coalesce("previous.values", "stored_values")
    outcome = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == F.col("values"), "unchanged")
        .otherwise("updated")
    )
    applied = (
        OrderedGroups(valid_messages, ["id"], "seq")
        .scan(valid_messages, previous=previous_row("values"))
        .join(
            stored.select("id", F.struct(*result.columns).alias("stored_values")),
            "id",
            "left",
        )
        .select(*metadata_cols, outcome.alias("outcome"))
    )
    return applied.union(
        parsed.filter(F.col("reason").isNotNull()).select(
            *metadata_cols, F.lit("rejected")
        )
    )


def collapse_updates(updates: DataFrame, result: ResultFormat) -> DataFrame:
    """Deduplicate updates by ``id``, keeping the latest values and the first insert time."""
    value_cols = [
        name
        for name in updates.columns
        if name not in ("id", result.inserted_at, *ORDER_COLUMNS)
    ]
    return (
        updates.groupBy("id")
        .agg(
            F.max_by(F.struct(*value_cols), "write_order").alias("last"),
            F.min_by(result.inserted_at, "insert_order").alias(result.inserted_at),
            F.min("insert_order").alias("insert_order"),
            F.max("write_order").alias("write_order"),
        )
        .select("id", "last.*", result.inserted_at, *ORDER_COLUMNS)
    )


def apply_updates(
    stored: DataFrame, updates: DataFrame, result: ResultFormat
) -> DataFrame:
    """Upsert updates into the stored rows. Ordering ties keep the new values and the stored insert time."""
    insert_cols = [result.inserted_at, "insert_order"]
    value_cols = [name for name in stored.columns if name not in ("id", *insert_cols)]
    return (
        stored.withColumn("is_new", F.lit(False))
        .unionByName(updates.withColumn("is_new", F.lit(True)))
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("write_order", "is_new")).alias(
                "last"
            ),
            F.min_by(F.struct(*insert_cols), F.struct("insert_order", "is_new")).alias(
                "first"
            ),
        )
        .select("id", "last.*", "first.*")
    )


def get_latest_inserted_rows(
    table: DataFrame, result: ResultFormat, limit: int = LATEST_ROW_COUNT
) -> DataFrame:
    """Return the rows with the most recent first-insert time, breaking ties by ascending ``id``."""
    return table.orderBy(F.desc(result.inserted_at), "id").limit(limit)


def build_monitor_report(
    tables: Mapping[ResultFormat, DataFrame], newest: int = LATEST_ROW_COUNT
) -> DataFrame:
    """Report each serving table's row count (``place`` 0) and its most recently inserted rows (``place`` 1 onwards)."""
    return reduce(
        DataFrame.unionByName,
        (_monitor_table(table, result, newest) for result, table in tables.items()),
    )


def _monitor_table(table: DataFrame, result: ResultFormat, newest: int) -> DataFrame:
    df = materialize(
        table.select(
            "id", "district", F.col("total_crimes").cast("bigint"), result.inserted_at
        )
    )
    count_row = df.agg(F.lit(0).alias("place"), F.count("*").alias("record_count"))
    entry = F.struct((-F.unix_micros(result.inserted_at)).alias("age"), *df.columns)
    latest_rows = (
        get_latest_inserted_rows(df, result, newest)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("place"), "col.*")
    )
    return (
        count_row.unionByName(latest_rows, allowMissingColumns=True)
        .select(
            F.lit(result.title).alias("table_name"),
            "place",
            "record_count",
            *df.columns,
        )
        .withColumnRenamed(result.inserted_at, "first_seen")
    )


def find_stale_updates(messages: DataFrame, result: ResultFormat) -> DataFrame:
    """Find valid messages that revert their row to an older window, or to a lower count within the same window."""
    progress = F.struct(
        *(name for name in ("window_start", "total_crimes") if name in result.columns)
    )
    valid_messages = get_valid_messages(messages, result).select(
        "seq", "msg_key", progress.alias("progress")
    )
    updates = materialize(valid_messages.distinct())
    return (
        OrderedGroups(updates, ["msg_key"], "seq")
        .scan(updates, previous=previous_row("seq", "progress"))
        .filter(F.col("progress") < F.col("previous.progress"))
        .select(
            F.lit(result.name).alias("topic"),
            "seq",
            "msg_key",
            "progress.total_crimes",
            F.col("previous.seq").alias("previous_seq"),
            F.col("previous.progress.total_crimes").alias("previous_total"),
        )
    )
