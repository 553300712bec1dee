"""One-week-ahead predictions per district, backtested week by week.

Each model is trained on the weeks before a cutoff date and then predicts every complete week after them. All features
use window frames that end one week before the target week, which prevents leakage from that week or later ones.
"""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.measures import (
    build_share_aggregates,
    sum_columns,
    total_crimes,
)
from beatledger.functions.times import (
    DAYS_PER_WEEK,
    window_start_from_index,
    utc_date,
    window_index,
)
from beatledger.models.classifier import fit_classifier
from beatledger.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from beatledger.operators.execution import materialize, global_aggregate

_TIME_SERIES_KEY = ("district", "week")
# Prior standard deviation of each ensemble weight around its initial value.
_WEIGHT_PRIOR_STDDEV = 0.5


def forecast_volumes(incidents: DataFrame, test_from: date) -> DataFrame:
    """Forecast the weekly number of countable incidents for each district that had any before ``test_from``.

    A district's recent count is noisy, whereas its share of the citywide total is stable and that total captures
    seasonality. A ridge regression blends base forecasts of both kinds. It shrinks towards using only the first
    forecast, and deviates from that as far as the training data supports.
    """

    def trailing_mean(num_weeks: int) -> Column:
        return _aggregate_prior_weeks(F.avg("total_crimes"), num_weeks)

    def sum_citywide(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("week"))

    def forecast_top_down(share_col: str, level_col: str) -> Column:
        return F.zeroifnull(
            F.try_divide(F.col(share_col), sum_citywide(share_col))
        ) * sum_citywide(level_col)

    base_forecasts = (
        forecast_top_down("year", "fortnight"),
        forecast_top_down("quarter", "fortnight"),
        forecast_top_down("year", "quarter"),
        F.col("fortnight"),
    )
    weekly_df = materialize(
        _build_dense_weekly_counts(incidents, DAYS_PER_WEEK, test_from, total_crimes())
        .withColumns(
            {
                "fortnight": trailing_mean(2),
                "quarter": trailing_mean(13),
                "year": trailing_mean(52),
                "is_known": _aggregate_prior_weeks(F.max("is_past")),
            }
        )
        .filter(F.col("year").isNotNull())
        .withColumn("candidates", F.array(*base_forecasts))
    )
    weights = _fit_ensemble_weights(weekly_df.filter("is_past"), len(base_forecasts))
    blended = sum(
        weight * F.col("candidates")[index] for index, weight in enumerate(weights)
    )
    forecast = F.greatest(blended, F.lit(0.0)).alias("forecast")
    test_df = weekly_df.filter(~F.col("is_past") & F.col("is_known"))
    return test_df.select("district", "window_start", "total_crimes", forecast)


def predict_alerts(
    incidents: DataFrame, test_from: date, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Predict the alert ``probability`` for each window whose previous window has countable, enriched incidents.

    The features include the district's historical alert log-odds and the margin between its index-crime share and the
    threshold over several lookback periods, standardised by the week-to-week noise at its volume.
    """
    volume = _aggregate_prior_weeks(F.avg("total_crimes"), 8)
    long_run_share = (_aggregate_prior_weeks(F.sum("fbi_index_crimes")) + 1) / (
        _aggregate_prior_weeks(F.sum("total_crimes")) + 2
    )
    # Binomial noise at this volume, plus a volume-independent drift of about seven percentage points.
    share_stddev = F.sqrt(0.25 / (volume + 1) + 0.07**2)

    def compute_margin(num_weeks: int) -> Column:
        # Smooth towards the long-run share with a pseudo-count of 20 to stabilise low-volume districts.
        share = (
            _aggregate_prior_weeks(F.sum("fbi_index_crimes"), num_weeks)
            + 20 * long_run_share
        ) / (_aggregate_prior_weeks(F.sum("total_crimes"), num_weeks) + 20)
        return (share - rule.threshold / 100) / share_stddev

    alert_odds = (_aggregate_prior_weeks(F.count_if("alerted")) + 1) / (
        _aggregate_prior_weeks(F.count_if(~F.col("alerted"))) + 1
    )
    features = F.array(
        compute_margin(1),
        compute_margin(4),
        compute_margin(52),
        F.log(alert_odds),
        F.exp(-volume),
    )
    weekly_df = materialize(
        _build_dense_weekly_counts(
            incidents, rule.days, test_from, *build_share_aggregates()
        )
        .withColumn("alerted", rule.fires())
        .withColumns(
            {
                "signals": features,
                "count_before": _aggregate_prior_weeks(F.sum("total_crimes"), 1),
            }
        )
        .filter(F.col("count_before") > 0)
    ).withColumn("features", array_to_vector(F.col("signals")))

    training_df = weekly_df.filter("is_past").withColumns(
        {"label": F.col("alerted").cast("double"), "weight": F.lit(1)}
    )
    scorer = fit_classifier(training_df, prior_variance=1.0)
    return scorer(weekly_df.filter(~F.col("is_past"))).select(
        "district", "window_start", "alerted", "probability"
    )


def _fit_ensemble_weights(training_df: DataFrame, num_candidates: int) -> list[float]:
    """Fit weights for the ``candidates`` forecasts by ridge regression on the residuals of the first one."""
    candidates = [F.col("candidates")[index] for index in range(num_candidates)]
    residual = F.col("total_crimes") - candidates[0]
    cross_products = (
        F.zeroifnull(F.sum(left * right))
        for left in candidates
        for right in (*candidates, residual)
    )
    mse, *sums = training_df.agg(
        F.zeroifnull(F.avg(residual * residual)), *cross_products
    ).first()
    normal_equations = np.reshape(sums, (num_candidates, num_candidates + 1))
    # Counts are integers, so even a perfect fit has a rounding variance of 1/12.
    penalty = (mse + 1 / 12) / _WEIGHT_PRIOR_STDDEV**2
    return (
        np.eye(num_candidates)[0]
        + np.linalg.solve(
            normal_equations[:, :-1] + penalty * np.eye(num_candidates),
            normal_equations[:, -1],
        )
    ).tolist()


def _build_dense_weekly_counts(
    incidents: DataFrame, days: int, test_from: date, *aggregates: Column
) -> DataFrame:
    """Return zero-filled counts per district, from its first window to the last complete one.

    ``is_past`` flags the windows that start before ``test_from``.
    """
    counts = materialize(
        incidents.groupBy(
            "district", window_index("event_time", days).alias("week")
        ).agg(*aggregates)
    )
    incomplete_week = global_aggregate(counts, F.max("week"))
    week_spine = (
        counts.groupBy("district")
        .agg(F.min("week").alias("week"))
        .withColumn("week", F.explode(F.sequence("week", incomplete_week)))
    )
    return (
        counts.unionByName(week_spine, allowMissingColumns=True)
        .filter(F.col("week") < incomplete_week)
        .groupBy(*_TIME_SERIES_KEY)
        .agg(
            *sum_columns(
                *(name for name in counts.columns if name not in _TIME_SERIES_KEY)
            )
        )
        .fillna(0)
        .withColumn("window_start", window_start_from_index(F.col("week"), days))
        .withColumn("is_past", utc_date("window_start") < test_from)
    )


def _aggregate_prior_weeks(aggregate: Column, num_weeks: int | None = None) -> Column:
    """Aggregate over a district's previous ``num_weeks`` weeks (all by default), excluding the current week."""
    start = -num_weeks if num_weeks else Window.unboundedPreceding
    return aggregate.over(
        Window.partitionBy("district").orderBy("week").rowsBetween(start, -1)
    )
