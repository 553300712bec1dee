"""Salt hot IDs so that their rows, including exact duplicates, can be spread across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import limit_sketch_partitions, materialize
from beatledger.operators.heavy_keys import heavy_keys, key_hash, get_slice_count

# A key with fewer rows cannot overload a task, regardless of its share of the table.
_HOT_KEY_MIN_ROWS = 1_024


def salt_hot_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``copy`` salt column that is unique across the rows of a hot ID (including null) and 0 for other rows.

    Hot ID detection scans only the ID column. The salted rows are materialized, so their salts stay stable across
    task retries and later reads.
    """
    counts = (
        limit_sketch_partitions(df)
        .agg(heavy_keys([id_column], 1 / get_slice_count(df.sparkSession)))
        .first()[0]
    )
    hot_hashes = [
        id_hash for id_hash, count in counts.items() if count >= _HOT_KEY_MIN_ROWS
    ]
    unsalted = df.withColumn("copy", F.lit(0).cast("long"))
    if not hot_hashes:
        return unsalted
    is_hot = key_hash([id_column]).isin(hot_hashes)
    salted = materialize(
        df.filter(is_hot).withColumn("copy", F.monotonically_increasing_id())
    )
    return unsalted.filter(~is_hot).union(salted)
