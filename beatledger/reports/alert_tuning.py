"""Alert analysis and tuning reports. All functions take countable, enriched incidents."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.measures import (
    percentage,
    build_share_aggregates,
    sum_columns,
)
from beatledger.functions.times import SECONDS_PER_DAY, window_index
from beatledger.operators.alerts import (
    SHARE_COUNTS,
    SHARE_KEY,
    DEFAULT_ALERT_RULE,
    AlertRule,
    find_alerts,
    compute_index_shares,
    with_alert_window,
)
from beatledger.operators.execution import create_literal_df
from beatledger.operators.lateness import is_late, with_stream_time
from beatledger.operators.ordering import OrderedGroups, running_count


def sweep_alert_parameters(
    incidents: DataFrame,
    window_lengths: Sequence[int] = (1, 7, 14, 30),
    thresholds: Sequence[int] = (50, 55, 60, 70, 80),
) -> DataFrame:
    """Count the alerts for each combination of window length and threshold, using a single daily aggregation."""
    daily_counts = incidents.groupBy(
        window_index("event_time", 1).alias("day"), "district"
    ).agg(*build_share_aggregates())
    window_counts = (
        daily_counts.withColumn("window_days", F.explode(F.lit(list(window_lengths))))
        .groupBy(
            "window_days", F.floor(F.col("day") / F.col("window_days")), "district"
        )
        .agg(*sum_columns(*SHARE_COUNTS))
        .select(
            "window_days",
            F.explode(F.lit(list(thresholds))).alias("threshold"),
            "district",
            *SHARE_COUNTS,
        )
    )
    param_grid = create_literal_df(
        incidents.sparkSession,
        product(window_lengths, thresholds),
        "window_days int, threshold int",
    )
    is_alert = percentage(*SHARE_COUNTS) > F.col("threshold")
    return (
        window_counts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_days", "threshold")
        .agg(
            F.count("district").alias("window_count"),
            F.count_if(is_alert).alias("alert_count"),
            F.count_distinct(F.when(is_alert, F.col("district"))).alias(
                "alerted_districts"
            ),
            F.sum(F.when(is_alert, F.col("total_crimes")).otherwise(0)).alias(
                "alerted_crimes"
            ),
        )
    )


def sweep_grace_periods(
    incidents: DataFrame,
    grace_periods: Sequence[int] = (0, 1, 3, 7, 30),
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Count the dropped late records and the missed or false final alerts for each grace period, given in days."""
    dropped_counts = [
        F.struct(
            F.lit(grace_days).alias("grace_days"),
            F.count_if(is_late(rule.days, grace_days)).alias("dropped"),
            F.count_if(is_late(rule.days, grace_days) & F.col("is_index")).alias(
                "dropped_index"
            ),
        )
        for grace_days in grace_periods
    ]
    window_counts = (
        with_alert_window(with_stream_time(incidents), rule.days)
        .groupBy(*SHARE_KEY)
        .agg(*build_share_aggregates(), F.array(*dropped_counts).alias("losses"))
        .select(*SHARE_COUNTS, F.inline("losses"))
    )
    param_grid = create_literal_df(
        incidents.sparkSession, zip(grace_periods), "grace_days int"
    )
    expected_alert = rule.fires()
    actual_alert = rule.fires(
        F.col("fbi_index_crimes") - F.col("dropped_index"),
        F.col("total_crimes") - F.col("dropped"),
    )
    return (
        window_counts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("grace_days")
        .agg(
            F.zeroifnull(F.sum("dropped")).alias("dropped_crimes"),
            F.count_if(F.col("dropped") > 0).alias("affected_windows"),
            F.count_if(expected_alert & ~actual_alert).alias("missed_alerts"),
            F.count_if(~expected_alert & actual_alert).alias("false_alerts"),
        )
    )


def compare_early_and_final_alerts(
    incidents: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Replay each window in arrival order to find early alerts and check whether the final share confirms them."""
    windowed = with_alert_window(incidents, rule.days)
    running_counts = OrderedGroups(windowed, SHARE_KEY, "seq").scan(
        windowed, index_so_far=running_count("is_index"), all_so_far=running_count()
    )
    return (
        running_counts.withColumn(
            "alert_seq", F.when(rule.fires("index_so_far", "all_so_far"), F.col("seq"))
        )
        .groupBy(*SHARE_KEY)
        .agg(
            F.count("alert_seq").alias("early_alerts"),
            F.min_by("received_at", "alert_seq").alias("first_alert_at"),
            F.max_by("received_at", "alert_seq").alias("last_alert_at"),
            *build_share_aggregates(),
        )
        .filter(F.col("early_alerts") > 0)
        .withColumns(
            {"final_percentage": percentage(*SHARE_COUNTS), "confirmed": rule.fires()}
        )
        .drop("fbi_index_crimes")
    )


def find_alert_streaks(
    incidents: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Group each district's consecutive alert windows into streaks."""
    # Gaps and islands: window index minus row number is constant within a streak, so it serves as the streak ID.
    alert_number = F.row_number().over(
        Window.partitionBy("district").orderBy("window_start")
    )
    return (
        find_alerts(incidents, rule)
        .withColumn("run", window_index("window_start", rule.days) - alert_number)
        .groupBy("district", "run")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count("*").alias("window_count"),
            *sum_columns("total_crimes", "fbi_index_crimes"),
            F.max("fbi_percentage").alias("peak_percentage"),
        )
        .drop("run")
    )


def rank_alert_categories(
    incidents: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE, top_n: int = 3
) -> DataFrame:
    """Return each alert's top categories by index-crime count, with their window and overall district shares."""
    by_district_window = Window.partitionBy("district", "window_start")
    by_district = Window.partitionBy("district")
    by_district_category = Window.partitionBy("district", "primary_description")
    index_crimes = F.col("fbi_index_crimes")
    return (
        with_alert_window(incidents, rule.days)
        .groupBy(*SHARE_KEY, "primary_description")
        .agg(*build_share_aggregates())
        .withColumn("district_total", F.sum("total_crimes").over(by_district))
        .withColumn(
            "usual_percentage",
            percentage(
                F.sum(index_crimes).over(by_district_category), "district_total"
            ),
        )
        .withColumns(
            {
                "window_total": F.sum("total_crimes").over(by_district_window),
                "window_index": F.sum(index_crimes).over(by_district_window),
                "place": F.row_number().over(
                    by_district_window.orderBy(
                        index_crimes.desc(), "primary_description"
                    )
                ),
            }
        )
        .filter(
            rule.fires("window_index", "window_total")
            & (index_crimes > 0)
            & (F.col("place") <= top_n)
        )
        .select(
            *SHARE_KEY,
            "place",
            "primary_description",
            index_crimes.alias("index_crimes"),
            percentage(index_crimes, "window_total").alias("window_percentage"),
            "usual_percentage",
        )
    )


def detect_baseline_alerts(
    incidents: DataFrame,
    window_days: int = DEFAULT_ALERT_RULE.days,
    baseline_days: int = 84,
    min_score: float = 3.0,
) -> DataFrame:
    """Find the windows whose index-crime count is far above what the district's trailing baseline share predicts.

    The score is the binomial z-score. It is null when the baseline share is missing, 0 or 1.
    """
    baseline_window = (
        Window.partitionBy("district")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-baseline_days * SECONDS_PER_DAY, -1)
    )
    share = F.col("baseline_share")
    expected = F.col("total_crimes") * share
    return (
        compute_index_shares(incidents, window_days)
        .withColumn(
            "baseline_share",
            F.sum("fbi_index_crimes").over(baseline_window)
            / F.sum("total_crimes").over(baseline_window),
        )
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("fbi_index_crimes") - expected, F.sqrt(expected * (1 - share))
            ),
        )
        .filter(F.round("z_score", 6) > min_score)
        .select(
            *SHARE_KEY, "total_crimes", "fbi_index_crimes", "baseline_share", "z_score"
        )
    )
