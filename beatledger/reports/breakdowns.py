"""Breakdowns by category, district and area. Each report aggregates first and then uses only the counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.measures import (
    ROLLUP_COUNTS,
    build_rollup_aggregates,
    sum_columns,
    total_crimes,
)
from beatledger.functions.text import is_blank
from beatledger.functions.times import utc_year
from beatledger.operators.execution import (
    broadcast_if_small,
    materialize,
    global_aggregate,
)
from beatledger.operators.records import fill_null_flags
from beatledger.operators.rollups import GROUP_COLUMNS


def compute_subtotals(incidents: DataFrame) -> DataFrame:
    """Cube enriched incident counts by year, category and district. Rolled-up dimensions are null."""
    return (
        _with_year(incidents)
        .groupBy("event_year", *GROUP_COLUMNS)
        .agg(*build_rollup_aggregates())
        .cube("event_year", *GROUP_COLUMNS)
        .agg(*sum_columns(*ROLLUP_COUNTS))
        .withColumn("arrest_rate", F.col("arrest_count") / F.col("total_crimes"))
    )


def rank_top_offences(
    incidents: DataFrame, codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the most frequent known offences per district and year. Share denominators include unknown codes."""
    by_district_year = Window.partitionBy("district", "event_year")
    return (
        _with_year(incidents)
        .groupBy("district", "event_year", "iucr")
        .agg(total_crimes(), (F.count_if("arrest") / F.count("*")).alias("arrest_rate"))
        .withColumn(
            "share",
            F.col("total_crimes") / F.sum("total_crimes").over(by_district_year),
        )
        .join(codes, "iucr")
        .withColumn(
            "place",
            F.row_number().over(
                by_district_year.orderBy(F.desc("total_crimes"), "iucr")
            ),
        )
        .filter(F.col("place") <= top_n)
        .select(
            "district",
            "event_year",
            "place",
            "iucr",
            "primary_description",
            "secondary_description",
            "total_crimes",
            "share",
            "arrest_rate",
        )
    )


def count_by_area_and_category(records: DataFrame) -> DataFrame:
    """Count enriched records by community area and category, excluding blank areas."""
    return (
        records.filter(~is_blank(F.col("com_area")))
        .groupBy("com_area", "primary_description")
        .agg(total_crimes())
    )


def compute_location_quotients(records: DataFrame) -> DataFrame:
    """Divide each category's share in an area by its city-wide share. Values above 1 indicate over-representation."""
    area_counts = materialize(count_by_area_and_category(records))
    city_counts = area_counts.groupBy("primary_description").agg(
        F.sum("total_crimes").alias("city_crimes")
    )
    return (
        area_counts.join(broadcast_if_small(city_counts), "primary_description")
        .select(
            *area_counts.columns,
            (
                F.col("total_crimes")
                / F.sum("total_crimes").over(Window.partitionBy("com_area"))
            ).alias("area_share"),
            (
                F.col("city_crimes")
                / global_aggregate(area_counts, F.sum("total_crimes"))
            ).alias("city_share"),
        )
        .withColumn("location_quotient", F.col("area_share") / F.col("city_share"))
    )


def compute_standardised_arrests(incidents: DataFrame) -> DataFrame:
    """Compare each district's arrests with those expected at city-wide rates for its own mix of offences.

    The rates are stratified by year, offence code and domestic flag (indirect standardisation).
    """
    by_stratum = Window.partitionBy("event_year", "iucr", "domestic")
    city_rate = F.sum("arrest_count").over(by_stratum) / F.sum("total_crimes").over(
        by_stratum
    )
    return (
        _with_year(fill_null_flags(incidents))
        .groupBy("district", "event_year", "iucr", "domestic")
        .agg(total_crimes(), F.count_if("arrest").alias("arrest_count"))
        .withColumn("expected_arrests", F.col("total_crimes") * city_rate)
        .groupBy("district", "event_year")
        .agg(*sum_columns("total_crimes", "arrest_count", "expected_arrests"))
        .withColumn("arrest_ratio", F.try_divide("arrest_count", "expected_arrests"))
    )


def _with_year(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("event_year", utc_year("event_time"))
