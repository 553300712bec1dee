"""Test sketch-based estimates and samples against exact results."""

import math

import numpy as np
import pytest

from beatledger.jobs.distinct_counts import IncidentSketches
from beatledger.operators.records import (
    filter_countable,
    filter_non_blank_ids,
    filter_valid_coordinates,
)
from beatledger.plans import inputs, places, quality, rollups
from beatledger.reports.quality import estimate_delay_quantiles
from beatledger.reports.repeats import find_frequent_addresses
from beatledger.sinks.append_table import Batch
from tests.samples import record, records_frame, collect_sorted_rows, utc


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_distinct_count_estimates_are_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    records = (
        filter_non_blank_ids(inputs.incidents(spark, data_dir))
        .select("incident_id", "date_text", "district")
        .toPandas()
    )
    records["year_month"] = records["date_text"].str[:7]
    exact_counts = {}
    for rolled_up_columns in (
        [],
        ["year_month"],
        ["district"],
        ["year_month", "district"],
    ):
        groups = records.assign(**dict.fromkeys(rolled_up_columns, "*")).groupby(
            ["year_month", "district"]
        )["incident_id"]
        exact_counts |= {key: (len(ids), ids.nunique()) for key, ids in groups}

    estimates = collect_sorted_rows(
        rollups.distinct_incidents_approx(spark, data_dir).fillna("*")
    )
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    for month, district, record_count, estimate in estimates:
        expected_count, distinct_count = exact_counts[month, district]
        assert record_count == expected_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_id_repeated_across_batches_is_counted_once(spark, tmp_path):
    sketches = IncidentSketches(spark, str(tmp_path))
    batch_df = filter_countable(
        records_frame(
            spark, [record(), record(incident_id="2"), record(incident_id=" ")]
        )
    )
    for batch_name in ("first", "second", "second"):
        sketches.add(batch_df, Batch(batch_name))
    assert collect_sorted_rows(sketches.estimates())[0] == (None, None, 4, 2)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    records = (
        inputs.incidents(spark, data_dir)
        .select("district", "event_time", "received_at")
        .toArrow()
        .to_pandas()
    )
    delays = (records["received_at"] - records["event_time"]).astype("int64") / 1e6
    estimates = collect_sorted_rows(quality.reporting_delay_quantiles(spark, data_dir))
    assert len(estimates) == records["district"].nunique() + 1
    for district, count, max_delay, *quantiles in estimates:
        sorted_delays = np.sort(
            delays if district is None else delays[records["district"] == district]
        )
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank, max_rank = np.clip(
                [
                    math.floor((level - 0.002) * count),
                    math.ceil((level + 0.002) * count),
                ],
                1,
                count,
            )
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_record_received_before_event_time_has_negative_delay(spark):
    early_df = filter_countable(
        records_frame(
            spark,
            [record("2023-01-15 10:00:01.5", received_at=utc("2023-01-15 10:00"))],
        )
    )
    assert collect_sorted_rows(estimate_delay_quantiles(early_df)) == [
        (district, 1, -1.5, -1.5, -1.5, -1.5) for district in (None, "1")
    ]


def test_frequent_addresses_match_exact_heavy_hitters(spark, data_dir):
    counts = (
        filter_valid_coordinates(inputs.records(spark, data_dir))
        .select("latitude", "longitude")
        .toPandas()
        .value_counts()
    )
    expected = [
        (*address, count, counts.sum())
        for address, count in counts.items()
        if 1000 * count >= counts.sum()
    ]
    assert collect_sorted_rows(
        places.frequent_locations_approx(spark, data_dir)
    ) == sorted(expected)


def test_finds_address_exactly_at_min_share_among_rare_addresses(spark):
    records = [record(latitude=0.0 if i % 20 == 0 else i / 100) for i in range(4_000)]
    assert collect_sorted_rows(
        find_frequent_addresses(records_frame(spark, records), min_share=0.05)
    ) == [(0.0, -87.63, 200, 4_000)]


def test_audit_sample_is_uniform_within_strata_weighted_and_deterministic(
    spark, data_dir
):
    strata_columns = ["district", "primary_description"]
    population = (
        inputs.load_enriched_incidents(spark, data_dir)
        .select("seq", *strata_columns)
        .toPandas()
    )
    population["size"] = population.groupby(strata_columns)["seq"].transform("size")
    population["position"] = (
        population.groupby(strata_columns)["seq"].rank() - 0.5
    ) / population["size"]

    sample = (
        quality.audit_sample(spark, data_dir)
        .toPandas()
        .merge(population, validate="one_to_one")
    )
    assert (
        sample.groupby(strata_columns)
        .size()
        .equals(population.groupby(strata_columns).size().clip(upper=20))
    )
    assert (sample["stratum_size"] == sample["size"]).all()
    assert sample["weight"].sum() == pytest.approx(len(population))
    assert abs(sample["position"].mean() - 0.5) <= 1.5 / math.sqrt(len(sample))
    assert collect_sorted_rows(quality.audit_sample(spark, data_dir), "seq") == sorted(
        zip(sample["seq"])
    )
