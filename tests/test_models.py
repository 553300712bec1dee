"""Test model accuracy on held-out data and recovery of known ground truth from synthetic data."""

import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from beatledger.functions.times import utc_date
from beatledger.models.arrests import score_arrests
from beatledger.models.centres import find_median_centres
from beatledger.models.contagion import _compute_exposures, fit_contagion
from beatledger.models.districts import predict_districts
from beatledger.models.mixtures import fit_mixtures
from beatledger.models.outbreaks import (
    DEFAULT_SCAN_SETTINGS,
    _TileScanner,
    find_clusters,
)
from beatledger.models.weekly import forecast_volumes, predict_alerts
from beatledger.models.zones import cluster_service_zones
from beatledger.operators.alerts import compute_index_shares
from beatledger.operators.codes import enrich
from beatledger.operators.records import (
    filter_countable,
    filter_valid_dates,
    filter_valid_coordinates,
)
from beatledger.plans import inputs, models
from beatledger.reports.breakdowns import count_by_area_and_category
from tests.samples import record, records_frame, collect_sorted_rows, utc


def records_from_points(spark, points, **fields):
    return records_frame(
        spark,
        [record(latitude=float(y), longitude=float(x), **fields) for y, x in points],
    )


def pairwise_distances(points, centres):
    return np.linalg.norm(points[:, None] - centres[None], axis=2)


def test_arrest_model_beats_base_rate(spark, data_dirs):
    def log_loss(probability):
        return -np.log(np.where(scored["arrest"], probability, 1 - probability)).mean()

    incidents = inputs.incidents(spark, data_dirs["realistic"])
    is_training = F.col("date_text") < "2024"
    base_rate, holdout_count = incidents.agg(
        F.count_if(is_training & F.col("arrest")) / F.count_if(is_training),
        F.count_if(~is_training),
    ).first()
    scored = models.arrest_model(spark, data_dirs["realistic"]).toPandas()
    assert len(scored) == holdout_count
    assert log_loss(scored["probability"]) <= 0.9 * log_loss(base_rate)


@pytest.mark.parametrize("past_arrests", [[], [True], [True, None, False]])
def test_arrest_model_scores_unseen_and_null_values(spark, codes, past_arrests):
    holdout = [
        record("2024-01-01", iucr=None, domestic=None, district="new", arrest=arrest)
        for arrest in (True, None)
    ]
    records = records_frame(
        spark, [*(record(arrest=arrest) for arrest in past_arrests), *holdout]
    )
    (first,), (second,) = collect_sorted_rows(
        score_arrests(enrich(filter_countable(records), codes), date(2024, 1, 1)),
        "probability",
    )
    assert 0 < first == second < 1


def test_imputes_districts_from_coordinates(spark, data_dirs):
    predictions = models.district_imputation(spark, data_dirs["realistic"]).toPandas()
    labelled = predictions.dropna(subset="district")
    assert (
        predictions["predicted_district"].notna().all() and predictions["seq"].is_unique
    )
    assert (labelled["district"] == labelled["predicted_district"]).mean() >= 0.85


def test_point_far_from_training_data_falls_back_to_most_frequent_district(spark):
    training = records_from_points(spark, [(41, -87)] * 3, district="a").union(
        records_from_points(spark, [(42, -87)] * 2, district="")
    )
    query_points = records_from_points(spark, [(-90, 180), (42.001, -87)])
    assert collect_sorted_rows(
        predict_districts(training, query_points), "seq", "predicted_district"
    ) == [(1, "a"), (2, "")]
    assert collect_sorted_rows(
        predict_districts(training.limit(0), query_points), "predicted_district"
    ) == [(None,), (None,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_baseline(spark, data_root, scale):
    weeks = (
        models.weekly_volume_forecast(spark, str(data_root / scale))
        .toPandas()
        .sort_values("window_start")
    )
    weeks = weeks.assign(
        last_week=weeks.groupby("district")["total_crimes"].shift()
    ).dropna()
    mse, baseline_mse = (
        ((weeks[column] - weeks["total_crimes"]) ** 2).mean()
        for column in ("forecast", "last_week")
    )
    assert (weeks["forecast"] >= 0).all()
    assert mse <= 0.8 * baseline_mse


def test_forecast_learns_trend_from_short_history(spark):
    # Week n has n incidents. A two-week moving average alone would forecast 28.5 for week 30.
    event_times = [
        utc("2023-01-05") + timedelta(weeks=week)
        for week in range(1, 32)
        for _ in range(week)
    ]
    week_30 = utc("2023-01-05") + timedelta(weeks=30)
    forecasts = forecast_volumes(
        filter_countable(records_frame(spark, map(record, event_times))), week_30.date()
    )
    [(count, forecast)] = collect_sorted_rows(forecasts, "total_crimes", "forecast")
    assert count == 30 and abs(forecast - 30) < 1


def test_alert_risk_model_beats_base_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    training = compute_index_shares(
        inputs.load_enriched_incidents(spark, data_dir)
    ).where(F.col("window_start") < utc("2024-01-04"))
    base_rate = training.agg(F.avg((F.col("fbi_percentage") > 60).cast("int"))).first()[
        0
    ]
    risks = models.alert_risk_model(spark, data_dir).toPandas()
    brier_score, baseline_score = (
        ((probability - risks["alerted"]) ** 2).mean()
        for probability in (risks["probability"], base_rate)
    )
    assert brier_score <= 0.95 * baseline_score


@pytest.mark.parametrize(
    ("predict", "column"),
    [(forecast_volumes, "forecast"), (predict_alerts, "probability")],
)
def test_weekly_prediction_has_no_leakage_from_target_or_later_weeks(
    spark, data_dirs, predict, column
):
    def predict_target_week(incidents):
        predictions = predict(incidents, date(2024, 1, 4)).where(
            F.col("window_start") == utc("2024-02-01")
        )
        return dict(collect_sorted_rows(predictions, "district", column))

    incidents = inputs.load_enriched_incidents(spark, data_dirs["realistic"])
    future_incidents = incidents.where(
        utc_date("event_time") >= date(2024, 2, 1)
    ).withColumn("is_index", F.lit(True))
    expected = predict_target_week(incidents)
    assert expected
    assert predict_target_week(
        incidents.unionByName(future_incidents)
    ) == pytest.approx(expected, abs=1e-6)


def test_weekly_predictions_include_empty_weeks_and_exclude_incomplete_week(
    spark, codes
):
    records = [
        record("2024-01-03"),
        record("2024-01-04", district="new"),
        record("2024-01-18"),
    ]
    incidents = enrich(filter_countable(records_frame(spark, records)), codes)
    first_week = utc("2024-01-04")
    second_week = utc("2024-01-11")
    assert collect_sorted_rows(
        forecast_volumes(incidents, first_week.date()).drop("forecast")
    ) == [("1", first_week, 0), ("1", second_week, 0)]
    risks = predict_alerts(incidents, first_week.date())
    assert collect_sorted_rows(risks.drop("probability")) == [
        ("1", first_week, False),
        ("new", second_week, False),
    ]


def test_median_centres_match_known_geometric_medians(spark):
    random_points = np.random.default_rng(0).uniform(-1, 1, (400, 2)) * (80, 170)
    cases = {
        "one point": ([(0.1, 0.7)] * 3, (0.1, 0.7)),
        "line": ([(step**3 / 1000, 5) for step in range(31)], (15**3 / 1000, 5)),
        "majority": ([(41.9, -87.6)] * 3 + [(0, 0), (90, -180)], (41.9, -87.6)),
        "crossing diagonals": ([(0, 0), (0, 2), (3, 3), (2, 0)], (1, 1)),
        "whole globe": ([*random_points, *(random_points * -0.3)], (0, 0)),
    }
    records = [
        record(district=name, latitude=float(y), longitude=float(x))
        for name, (points, _) in cases.items()
        for y, x in points
    ]
    centres = find_median_centres(
        records_frame(spark, [*records, record(district=None)])
    )
    actual = {name: fields for name, *fields in collect_sorted_rows(centres)}
    assert actual.keys() == cases.keys()
    assert actual["one point"] == [3, 0.1, 0.7, 0.0]
    for name, (points, median) in cases.items():
        count, *centre, mean_distance = actual[name]
        expected_distance, optimal_distance = pairwise_distances(
            np.array(points), np.array([centre, median])
        ).mean(axis=0)
        assert count == len(points)
        assert mean_distance == pytest.approx(expected_distance, abs=1e-10)
        assert mean_distance <= optimal_distance + 1e-5


def test_median_centres_match_weiszfeld_reference(spark, data_dirs):
    records = filter_valid_coordinates(
        inputs.records(spark, data_dirs["realistic"])
    ).select("district", "latitude", "longitude")
    actual = dict(
        collect_sorted_rows(
            models.district_median_centres(spark, data_dirs["realistic"]),
            "district",
            "mean_distance",
        )
    )
    for district, group in records.toPandas().groupby("district"):
        points = group[["latitude", "longitude"]].to_numpy()
        centre = np.median(points, axis=0)
        for _ in range(300):
            distances = np.linalg.norm(points - centre, axis=1)
            centre = np.average(
                points, axis=0, weights=1 / np.maximum(distances, 1e-12)
            )
        assert actual[district] <= distances.mean() + 1e-5


def assert_zones_converged(zones, points):
    actual = np.array(collect_sorted_rows(zones))
    centroids = actual[:, 1:3]
    nearest_zone = pairwise_distances(points, centroids).argmin(axis=1)
    assert actual[:, 0].tolist() == list(range(min(20, len(np.unique(points, axis=0)))))
    assert centroids.tolist() == sorted(centroids.tolist())
    for zone, centroid in enumerate(centroids):
        assert actual[zone, 3] == (nearest_zone == zone).sum() > 0
        assert (
            np.linalg.norm(points[nearest_zone == zone].mean(axis=0) - centroid)
            <= 0.001
        )


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_service_zones_converge_to_incident_centroids(spark, data_dirs, tables):
    points = (
        filter_valid_coordinates(inputs.records(spark, data_dirs[tables]))
        .select("latitude", "longitude")
        .toPandas()
        .to_numpy()
    )
    assert_zones_converged(
        models.service_zone_clusters(spark, data_dirs[tables]), points
    )


def test_no_zone_is_empty_when_points_share_one_grid_cell(spark):
    points = 41.001 + np.random.default_rng(0).uniform(0, 0.001, (25, 2))
    assert_zones_converged(
        cluster_service_zones(records_from_points(spark, points)), points
    )


def test_assigns_each_area_to_nearest_cluster_centroid(spark, data_dirs):
    data_dir = data_dirs["realistic"]
    counts = count_by_area_and_category(
        enrich(inputs.records(spark, data_dir), inputs.codes(spark, data_dir))
    ).toPandas()
    counts = counts.pivot(
        index="com_area", columns="primary_description", values="total_crimes"
    ).fillna(0)
    actual = (
        models.area_mix_clusters(spark, data_dir)
        .toPandas()
        .set_index("com_area")
        .loc[counts.index]
    )
    weights = counts.sum(axis=1).to_numpy()
    cluster_ids = actual["cluster_id"].to_numpy()
    category_shares = counts.to_numpy() / weights[:, None]

    centroids = np.array(
        [
            np.average(
                category_shares, axis=0, weights=weights * (cluster_ids == cluster_id)
            )
            for cluster_id in range(4)
        ]
    )
    distances_to_mean = pairwise_distances(
        category_shares, np.average(category_shares, axis=0, weights=weights)[None]
    )[:, 0]
    assert actual["total_crimes"].tolist() == weights.tolist()
    assert (
        pairwise_distances(category_shares, centroids).argmin(axis=1).tolist()
        == cluster_ids.tolist()
    )
    assert actual["distance"].to_numpy() == pytest.approx(
        pairwise_distances(category_shares, centroids).min(axis=1)
    )
    assert weights @ actual["distance"] ** 2 <= 0.35 * (weights @ distances_to_mean**2)


def scattered_records(spark, hours, points):
    start = utc("2023-01-05")
    records = [
        record(
            start + timedelta(hours=float(hour)), latitude=float(y), longitude=float(x)
        )
        for hour, (y, x) in zip(hours, points)
    ]
    return filter_valid_dates(records_frame(spark, records))


def test_detects_injected_outbreak_but_not_purely_spatial_or_temporal_clusters(spark):
    rng = np.random.default_rng(1)
    hours_per_week = 168
    components = [
        (
            rng.uniform(0, 30 * hours_per_week, 6_000),
            rng.uniform(-0.1, 0.1, (6_000, 2)),
        ),
        (rng.uniform(0, 30 * hours_per_week, 300), rng.normal(0.07, 0.002, (300, 2))),
        (
            rng.uniform(10 * hours_per_week, 11 * hours_per_week, 300),
            rng.uniform(-0.1, 0.1, (300, 2)),
        ),
        # Inject the outbreak at the corner shared by four tiles, in the last two weeks.
        (
            rng.uniform(28 * hours_per_week, 30 * hours_per_week, 40),
            rng.normal(0, 0.003, (40, 2)),
        ),
    ]
    clusters = (
        find_clusters(scattered_records(spark, *map(np.concatenate, zip(*components))))
        .toArrow()
        .to_pylist()
    )
    top_cluster, *secondary_clusters = sorted(
        clusters, key=lambda cluster: -cluster["log_likelihood_ratio"]
    )
    assert (top_cluster["cluster_start"], top_cluster["is_ongoing"]) == (
        utc("2023-01-05") + timedelta(weeks=28),
        True,
    )
    assert (
        abs(top_cluster["centre_latitude"]) < 0.005
        and abs(top_cluster["centre_longitude"]) < 0.005
    )
    assert top_cluster["observed_crimes"] >= 35 and top_cluster["p_value"] <= 0.001
    assert len(secondary_clusters) <= 2


def test_mixture_fit_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 4, 3_000)
    densities = rng.exponential(1, (3_000, 4)) ** 2 * (1, 0.8, 0.05, 0)
    weights = np.full(4, 1 / 4)
    for _ in range(2_000):
        weights *= (counts / (densities @ weights)) @ densities / counts.sum()

    observations = spark.createDataFrame(
        pd.DataFrame({"name": "a", "count": counts, **dict(zip("wxyz", densities.T))})
    )
    for num_partitions in (1, 7):
        fit = fit_mixtures(observations.repartition(num_partitions), ["a"], [4])["a", 4]
        assert fit.weights == pytest.approx(weights, abs=1e-6)
        assert fit.log_likelihood == pytest.approx(
            counts @ np.log(densities @ weights), abs=1e-3
        )
    with pytest.raises(ArithmeticError, match="converge"):
        fit_mixtures(observations, ["a"], [4], most_passes=1)


def test_mixture_fit_reads_input_once_across_iterations(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    observations = (
        spark.range(500)
        .select(F.lit("a"), F.lit(1), F.rand(1), F.rand(2))
        .toDF("name", "count", "x", "y")
    )
    fit_mixtures(observations.mapInPandas(count_rows, observations.schema), ["a"], [2])
    assert rows_read.value == 500


def test_exposures_match_brute_force_across_tile_boundaries(spark):
    rng = np.random.default_rng(4)
    key_columns = ["primary_description", "cell_y", "cell_x", "hour"]
    # Every axis has a tile boundary at zero, and the hours fall on or next to the lag bin edges.
    hours = 24 * rng.integers(-9, 9, 1_500) + rng.integers(-1, 2, 1_500)
    values = [
        rng.choice(["a", "b"], 1_500),
        *rng.integers(-3, 3, (2, 1_500), np.int32),
        hours,
    ]
    counts = (
        pd.DataFrame(dict(zip(key_columns, values)))
        .assign(crimes=rng.integers(1, 4, 1_500))
        .drop_duplicates(key_columns)
    )
    categories, ys, xs, hours, crimes = (counts[column].to_numpy() for column in counts)

    expected = []
    for category, y, x, hour, crime_count in counts.itertuples(index=False):
        cell_distance, lag = (
            np.where(categories == category, np.maximum(abs(ys - y), abs(xs - x)), -1),
            hour - hours,
        )
        lag_masks = [
            (min_lag <= lag) & (lag <= max_lag)
            for min_lag, max_lag in ((1, 24), (25, 72), (73, 168))
        ]
        prior_counts = [
            crimes[(cell_distance == distance) & lag_mask].sum()
            for distance in (0, 1)
            for lag_mask in lag_masks
        ]
        expected.append(
            (
                category,
                y,
                x,
                hour,
                crime_count,
                crimes[(cell_distance == 0) & (abs(lag) > 168)].sum(),
                *prior_counts,
            )
        )
    exposure_columns = [
        f"{prefix}_{max_lag}"
        for prefix in ("here", "adjacent")
        for max_lag in (24, 72, 168)
    ]
    actual = _compute_exposures(spark.createDataFrame(counts))
    assert collect_sorted_rows(
        actual, *key_columns, "here", "at_other_times", *exposure_columns
    ) == sorted(expected)


def test_contagion_model_recovers_known_branching_ratio(spark):
    rng = np.random.default_rng(2)
    locations = rng.uniform(41, 41.2, (500, 2))

    def simulate_category(name, num_triggered):
        hours = rng.uniform(0, 17_000, 2_100)
        points = rng.choice(locations, 2_100)
        hours = np.concatenate(
            [hours, hours[:num_triggered] + rng.uniform(2, 23, num_triggered)]
        )
        points = np.concatenate(
            [points, points[:num_triggered] + rng.normal(0, 0.0004, (num_triggered, 2))]
        )
        return scattered_records(spark, hours, points).withColumn(
            "primary_description", F.lit(name)
        )

    fitted = fit_contagion(
        simulate_category("catching", 900).union(simulate_category("steady", 0))
    )
    self_exciting, background = fitted.orderBy("primary_description").collect()
    assert (self_exciting.incident_count, background.incident_count) == (3_000, 2_100)
    assert self_exciting.branching_ratio == pytest.approx(0.3, abs=0.04)
    assert self_exciting.mean_delay_hours < 24 and self_exciting.same_cell_share > 0.5
    assert background.branching_ratio < 0.03
    assert self_exciting.log_likelihood_gain > 50 * max(
        background.log_likelihood_gain, 1
    )


def test_outlier_dates_in_other_tiles_do_not_inflate_scan_memory():
    weekly_totals = dict.fromkeys(range(100), 1_000) | dict.fromkeys(
        range(1_000, 10_000, 9), 1
    )
    tile = pd.DataFrame(
        {"cell_y": 5, "cell_x": 6, "week": [10, 40, 41, 90], "crimes": [1, 15, 15, 1]}
    )
    tracemalloc.start()
    scan_results = _TileScanner(weekly_totals, DEFAULT_SCAN_SETTINGS).scan((0, 0), tile)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    top_cluster = scan_results.sort_values("score").iloc[-1]
    assert tuple(top_cluster[["week", "weeks", "observed"]]) == (41, 2, 30)
    assert top_cluster["expected"] == pytest.approx(32 * 2_000 / 101_000)
    assert peak_bytes < 30 * 2**20
