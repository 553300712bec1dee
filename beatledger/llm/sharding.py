"""Split documents into contiguous shards of similar byte size, using global prefix sums and only built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.hot_ids import salt_hot_ids
from beatledger.operators.execution import broadcast_if_small, materialize
from beatledger.operators.ordering import cumulative_frame, with_preceding_sum
from beatledger.session import parallelism

_PARTITIONS_PER_TASK = 128
_MAX_PARTITIONS = 2**18
_ADDED_COLUMNS = ("size", "byte_offset", "shard", "slot")
_SORT_COLUMNS = ("id", "tie", "copy")


def assign_shards(
    documents: DataFrame, shards: int, record_bytes: int = 8
) -> DataFrame:
    """Order the documents by ``doc_id`` and assign them to contiguous shards with the same target byte size.

    Adds ``size`` (the UTF-8 length of ``text`` plus ``record_bytes``), ``byte_offset`` (the sum of preceding sizes),
    ``shard`` and ``slot`` (0-based within the shard), replacing columns of those names. A document goes to the shard
    containing its midpoint, so a shard deviates from its target by at most the size of the largest document. A document
    larger than a shard can leave a shard empty. A null text counts as 0 bytes. Null IDs sort first, ties on ID are
    broken by text hash, and duplicate rows get consecutive slots. Empty input produces no rows.

    Rows are range-partitioned by sort key rather than by input split, so partition totals are the same on every scan
    of the input. Texts are shuffled once, and large groups of identical rows are split like any other key range.
    """
    if shards < 1 or record_bytes < 1:
        raise ValueError("There must be at least one shard, and one byte to a record.")
    sized_df = documents.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("tie"),
        (F.zeroifnull(F.octet_length("text")).cast("long") + record_bytes).alias(
            "size"
        ),
    )
    salted_df = salt_hot_ids(sized_df, "id")
    sizes = materialize(salted_df.drop("row"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    partition_bounds = _PartitionBounds(sizes, total)
    partition_offsets = broadcast_if_small(
        materialize(_compute_partition_offsets(partition_bounds.with_part(sizes)))
    )

    def with_shard(df: DataFrame) -> DataFrame:
        running_window = cumulative_frame(
            Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
        )
        twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20)")
        return (
            partition_bounds.with_part(df)
            .withColumns(
                {
                    "rows_in_part": F.row_number().over(running_window),
                    "bytes_in_part": F.sum("size").over(running_window),
                }
            )
            .join(partition_offsets, "part")
            .withColumn("rank", F.col("rows_before") + F.col("rows_in_part"))
            .withColumn(
                "byte_offset",
                F.col("bytes_before") + F.col("bytes_in_part") - F.col("size"),
            )
            .withColumn(
                "shard",
                F.call_function("div", twice_midpoint * shards, F.lit(2 * total)).cast(
                    "int"
                ),
            )
        )

    first_ranks = materialize(
        with_shard(sizes).groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return (
        with_shard(salted_df)
        .join(broadcast_if_small(first_ranks), "shard", "left")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .select("row.*", *_ADDED_COLUMNS)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory per shard, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


class _PartitionBounds:
    """Range partition boundaries, sampled from the sort keys with probability proportional to row size.

    They are passed to tasks through a scalar subquery, as a literal would be printed in every version of every plan.
    """

    def __init__(self, sizes: DataFrame, total: int):
        num_partitions = min(
            _PARTITIONS_PER_TASK * parallelism(sizes.sparkSession), _MAX_PARTITIONS
        )
        sample = sizes.filter(
            F.pmod(F.xxhash64(*_SORT_COLUMNS), F.lit(total // num_partitions + 1))
            < F.col("size")
        )
        self._keys = materialize(
            sample.agg(
                F.sort_array(F.collect_set(F.struct(*_SORT_COLUMNS))).alias("keys")
            )
        )
        self._count = self._keys.select(F.size("keys")).first()[0]

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add ``part``, the number of boundaries at or below each row's sort key, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get("keys", index + step - 1) <= F.struct(*_SORT_COLUMNS),
                index + step,
            ).otherwise(index)

        steps = F.lit([2**power for power in range(self._count.bit_length(), -1, -1)])
        # A lambda cannot reference a subquery. The optimizer inlines this column, so the keys are not copied per row.
        with_keys = df.withColumn("keys", self._keys.scalar())
        return with_keys.select(
            *df.columns, F.aggregate(steps, F.lit(0), advance).alias("part")
        )


def _compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    """Return the total row and byte counts of all preceding partitions for each ``part``."""
    totals = sizes.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    for metric in ("rows", "bytes"):
        totals = with_preceding_sum(totals, f"{metric}_before", F.col(metric), "part")
    return totals.select("part", "rows_before", "bytes_before")
