"""Time-series reports on incident counts. All functions take countable incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.measures import percentage, sum_columns, total_crimes
from beatledger.functions.times import (
    DAYS_PER_WEEK,
    format_month,
    window_start_from_index,
    utc_date,
    utc_hour,
    utc_month,
    window_index,
)
from beatledger.operators.execution import materialize, global_aggregate
from beatledger.operators.ordering import cumulative_frame
from beatledger.operators.rollups import GROUP_COLUMNS


def detect_volume_spikes(
    incidents: DataFrame, baseline_weeks: int = 12, min_score: float = 3.0
) -> DataFrame:
    """Find the weeks whose count is far above the district's trailing mean, using the Poisson z-score.

    Empty weeks count as zero. The first weeks of the input lack a full baseline and are excluded.
    """
    weekly_counts = materialize(
        incidents.groupBy(
            window_index("event_time", DAYS_PER_WEEK).alias("week"), "district"
        ).agg(total_crimes())
    )
    baseline_window = (
        Window.partitionBy("district").orderBy("week").rangeBetween(-baseline_weeks, -1)
    )
    return (
        weekly_counts.withColumn(
            "baseline", F.sum("total_crimes").over(baseline_window) / baseline_weeks
        )
        .withColumn(
            "score",
            F.try_divide(F.col("total_crimes") - F.col("baseline"), F.sqrt("baseline")),
        )
        .filter(
            (
                F.col("week")
                >= global_aggregate(weekly_counts, F.min("week")) + baseline_weeks
            )
            & (F.col("score") > min_score)
        )
        .withColumn(
            "window_start", window_start_from_index(F.col("week"), DAYS_PER_WEEK)
        )
        .select("window_start", "district", "total_crimes", "baseline", "score")
    )


def compare_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compare monthly counts of enriched incidents per category and district with the same month of the prior year."""
    monthly_counts = materialize(
        incidents.groupBy(utc_month("event_time").alias("month"), *GROUP_COLUMNS).agg(
            total_crimes()
        )
    )
    prior_year_counts = monthly_counts.select(
        F.add_months("month", 12).alias("month"),
        *GROUP_COLUMNS,
        F.col("total_crimes").alias("previous_crimes"),
    )
    month_range = global_aggregate(
        monthly_counts,
        F.struct(
            F.add_months(F.min("month"), 12).alias("first"),
            F.max("month").alias("last"),
        ),
    )
    change_percentage = percentage(
        F.col("total_crimes") - F.col("previous_crimes"), "previous_crimes"
    )
    return (
        monthly_counts.unionByName(prior_year_counts, allowMissingColumns=True)
        .fillna(0)
        .filter(F.col("month").between(month_range["first"], month_range["last"]))
        .groupBy(format_month(F.col("month")).alias("year_month"), *GROUP_COLUMNS)
        .agg(*sum_columns("total_crimes", "previous_crimes"))
        .withColumn("change_percentage", change_percentage)
    )


def build_daily_series(
    incidents: DataFrame, moving_avg_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Build a zero-filled series of daily counts per district, with moving averages and year-to-date totals."""
    daily_counts = materialize(
        incidents.groupBy("district", utc_date("event_time").alias("event_day")).agg(
            total_crimes()
        )
    )
    calendar = global_aggregate(
        daily_counts, F.sequence(F.min("event_day"), F.max("event_day"))
    )
    date_spine = (
        daily_counts.select("district")
        .distinct()
        .withColumn("event_day", F.explode(calendar))
    )
    series = (
        daily_counts.unionByName(date_spine.withColumn("total_crimes", F.lit(0)))
        .groupBy("district", "event_day")
        .agg(*sum_columns("total_crimes"))
    )
    by_district = Window.partitionBy("district").orderBy("event_day")
    for days in moving_avg_days:
        moving_avg = (
            F.sum("total_crimes").over(by_district.rowsBetween(1 - days, 0)) / days
        )
        series = series.withColumn(
            f"mean_{days}", F.when(F.row_number().over(by_district) >= days, moving_avg)
        )
    by_district_year = Window.partitionBy("district", F.year("event_day")).orderBy(
        "event_day"
    )
    return series.withColumn(
        "year_to_date", F.sum("total_crimes").over(cumulative_frame(by_district_year))
    )


def compute_hour_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Compute each category's distribution of enriched incidents by UTC weekday and hour. Day 1 is Monday."""
    return (
        incidents.groupBy(
            "primary_description",
            (F.weekday(utc_date("event_time")) + 1).alias("week_day"),
            utc_hour("event_time").alias("hour_of_day"),
        )
        .agg(
            total_crimes(),
            F.count_if("arrest").alias("arrests"),
            F.count_if("domestic").alias("domestics"),
        )
        .withColumns(
            {
                "share": F.col("total_crimes")
                / F.sum("total_crimes").over(Window.partitionBy("primary_description")),
                "arrest_rate": F.col("arrests") / F.col("total_crimes"),
                "domestic_rate": F.col("domestics") / F.col("total_crimes"),
            }
        )
        .drop("arrests", "domestics")
    )
