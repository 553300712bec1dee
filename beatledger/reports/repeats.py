"""Repeat-address and near-repeat reports. All functions take geolocated incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import LOCATION_COLUMNS
from beatledger.functions.measures import sum_columns
from beatledger.functions.text import is_blank
from beatledger.functions.times import DAYS_PER_WEEK, add_days, window_index, year_month
from beatledger.operators.execution import (
    limit_sketch_partitions,
    materialize,
    global_aggregate,
)
from beatledger.operators.heavy_keys import heavy_keys, is_hot_key, key_hash
from beatledger.operators.near_repeats import (
    aggregate_to_points,
    filter_without_predecessor,
)
from beatledger.operators.proximity import ProximityThreshold
from beatledger.operators.series import link_series

NEAR_REPEAT_THRESHOLD = ProximityThreshold(
    "primary_description", metres=200, hours=7 * 24
)
SERIES_THRESHOLD = ProximityThreshold("iucr", metres=200, hours=24)


def repeat_addresses(
    incidents: DataFrame, quick_days: int = 30, records: DataFrame | None = None
) -> DataFrame:
    """List the addresses with multiple incidents, counting those within ``quick_days`` of the previous one.

    Most addresses are fully aggregated after the first shuffle. Hot keys are bucketed into periods of ``quick_days``.
    Every gap within a period is a quick repeat, so only the gaps between periods are measured.

    Detecting hot keys takes an extra pass. If ``incidents`` is expensive to compute, supply its geolocated source
    ``records`` for that pass. They only affect load balancing across tasks, never the result.
    """
    periods = _aggregate_repeat_periods(
        incidents,
        is_hot_key(incidents if records is None else records, LOCATION_COLUMNS),
        quick_days,
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("period")
    )
    is_quick_repeat = F.col("first_time") <= add_days(previous_time, quick_days)
    quick_repeats = (
        F.col("incident_count")
        - F.col("slow_repeats")
        - F.when(is_quick_repeat, 0).otherwise(1)
    )
    return (
        periods.withColumn("quick_repeats", quick_repeats)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            *sum_columns("incident_count", "domestic_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sum_columns("quick_repeats"),
        )
        .filter(F.col("incident_count") > 1)
    )


def _aggregate_repeat_periods(
    incidents: DataFrame, is_hot: Column, quick_days: int
) -> DataFrame:
    """Aggregate hot-key addresses per period, and every other address with multiple incidents as a single period."""
    event_time = F.col("event_time")
    # Salting with the partition ID distributes a hot key's rows even when they share a timestamp.
    salt = F.when(is_hot, F.hash(event_time, F.spark_partition_id()))
    by_salted_address = Window.partitionBy(*LOCATION_COLUMNS, "salt").orderBy(
        event_time
    )
    repeat_flags = {
        "is_alone": F.count("*").over(
            by_salted_address.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        == 1,
        "is_slow": event_time
        > add_days(F.lag(event_time).over(by_salted_address), quick_days),
    }
    period = F.when(
        is_hot | event_time.isNull(), window_index(event_time, quick_days)
    ).otherwise(0)
    return (
        incidents.select(*LOCATION_COLUMNS, event_time, "domestic", salt.alias("salt"))
        .withColumns(repeat_flags)
        .filter(is_hot | ~F.col("is_alone"))
        .groupBy(*LOCATION_COLUMNS, period.alias("period"))
        .agg(
            F.count("*").alias("incident_count"),
            F.count_if("domestic").alias("domestic_count"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.count_if(F.col("is_slow") & ~is_hot).alias("slow_repeats"),
        )
    )


def find_frequent_addresses(
    incidents: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """List the addresses with at least ``min_share`` of all incidents, without counting every distinct address.

    A heavy-hitters sketch yields a bounded set of candidates, and a second pass computes their exact counts.
    """
    total, candidates = (
        limit_sketch_partitions(incidents)
        .agg(F.count("*"), heavy_keys(LOCATION_COLUMNS, min_share))
        .first()
    )
    return (
        incidents.filter(key_hash(LOCATION_COLUMNS).isin(list(candidates)))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("count_estimate"),
            F.lit(total).cast("bigint").alias("located_total"),
        )
        .filter(F.col("count_estimate") / F.col("located_total") >= min_share)
    )


def category_pairs(incidents: DataFrame) -> DataFrame:
    """Compute market-basket lift for each category pair. A basket is the set of categories at one address in one week.

    Basket size is bounded by the number of categories, and identical baskets are aggregated before being exploded.
    """
    baskets = materialize(
        incidents.select(
            *LOCATION_COLUMNS,
            window_index("event_time", DAYS_PER_WEEK).alias("week"),
            "primary_description",
        )
        .groupBy(*LOCATION_COLUMNS, "week")
        .agg(F.sort_array(F.collect_set("primary_description")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("basket_count"))
    )
    basket_items = baskets.select(
        "*", F.posexplode("categories").alias("position", "category_a")
    )
    category_counts = basket_items.groupBy("category_a").agg(
        F.sum("basket_count").alias("baskets_a")
    )
    remaining_items = F.slice("categories", F.col("position") + 2, F.size("categories"))
    pairs = basket_items.withColumn("category_b", F.explode(remaining_items)).groupBy(
        "category_a", "category_b"
    )
    expected = (
        F.col("baskets_a")
        / global_aggregate(baskets, F.sum("basket_count"))
        * F.col("baskets_b")
    )
    return (
        pairs.agg(*sum_columns("basket_count"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "baskets_b"), "category_b")
        .select("category_a", "category_b", "basket_count", "baskets_a", "baskets_b")
        .withColumn("lift", F.col("basket_count") / expected)
    )


def near_repeat_rates(
    incidents: DataFrame, reach: ProximityThreshold = NEAR_REPEAT_THRESHOLD
) -> DataFrame:
    """Compute the share of enriched incidents that are same-category near repeats, per month and category."""
    points = aggregate_to_points(incidents, reach)
    count = F.col("incident_count")
    month = year_month("event_time").alias("year_month")
    non_repeats = filter_without_predecessor(
        points, reach, by=[month, "primary_description"]
    ).withColumn("near_repeats", -count)
    return (
        points.withColumns(
            {"year_month": month, "total_crimes": count, "near_repeats": count}
        )
        .unionByName(non_repeats, allowMissingColumns=True)
        .groupBy("year_month", "primary_description")
        .agg(*sum_columns("total_crimes", "near_repeats"))
        .withColumn("rate", F.col("near_repeats") / F.col("total_crimes"))
    )


def find_incident_series(
    incidents: DataFrame, reach: ProximityThreshold = SERIES_THRESHOLD
) -> DataFrame:
    """List the incidents linked to others with the same offence code, each with the size and span of its series."""
    link_columns = ("seq", reach.kind, "event_time", *LOCATION_COLUMNS)
    coded_incidents = incidents.filter(~is_blank(F.col(reach.kind))).select(
        "incident_id", *link_columns
    )
    return link_series(coded_incidents, reach).drop(*link_columns)
