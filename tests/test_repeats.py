"""Tests for the repeat reports: shuffle behaviour, skewed keys and edge cases. All incidents are synthetic."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from beatledger.operators import near_repeats
from beatledger.operators.heavy_keys import salted_join
from beatledger.operators.records import get_latest_geolocated
from beatledger.plans import places
from beatledger.reports import repeats
from beatledger.reports.repeats import (
    category_pairs,
    near_repeat_rates,
    repeat_addresses,
)
from beatledger.session import session_settings
from tests.samples import make_frame, record, records_frame, collect_sorted_rows, utc

SCHEMA = "primary_description string, latitude double, longitude double, event_time timestamp, domestic boolean"


def incident(days=0, metres_north=0, category="THEFT", **overrides):
    return {
        "primary_description": category,
        "latitude": 41.88 + math.degrees(metres_north / 6_371_000),
        "longitude": -87.63,
        "event_time": utc("2023-01-01") + timedelta(days=days),
    } | overrides


@pytest.fixture(autouse=True)
def few_slices(monkeypatch):
    """Pin parallelism so the hot-key threshold does not depend on the machine's core count."""
    monkeypatch.setattr("beatledger.operators.heavy_keys.parallelism", lambda spark: 4)


@pytest.fixture
def shuffles_of(spark, capsys):
    """Return a helper that lists a plan's hash-partition exchanges, last to first, with auto-broadcast disabled."""

    def get_shuffles(result):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result.explain()
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if "Exchange hashpartitioning" in line
        ]

    return get_shuffles


def shuffle_partition_sizes(result):
    """Return the row count per partition for each shuffle, with AQE disabled to mimic a run on large tables."""

    def iter_partition_sizes(node):
        if node.nodeName() == "Exchange":
            yield [
                partition.size()
                for partition in node.execute().toJavaRDD().glom().collect()
            ]
        for index in range(node.children().size()):
            yield from iter_partition_sizes(node.children().apply(index))

    with session_settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return list(iter_partition_sizes(result._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def sparse_city(spark):
    """Return sparse incidents with a non-nullable category column, as produced by enrichment."""
    rng = random.Random(5)
    incidents = [
        incident(
            rng.uniform(0, 365),
            rng.uniform(0, 30_000),
            longitude=rng.uniform(-88, -87.6),
        )
        for _ in range(2_000)
    ]
    return make_frame(spark, incidents, SCHEMA).fillna(
        {"primary_description": "UNKNOWN"}
    )


def test_near_repeat_join_limits_fan_out_and_prunes_columns(sparse_city, monkeypatch):
    def spy_join(candidates_df, probes_df, *args, **kwargs):
        join_inputs.extend([candidates_df, probes_df])
        return salted_join(candidates_df, probes_df, *args, **kwargs)

    join_inputs = []
    monkeypatch.setattr(near_repeats, "salted_join", spy_join)
    near_repeat_rates(sparse_city)
    candidates_df, probes_df = join_inputs
    assert probes_df.count() < 2.5 * sparse_city.count()
    assert candidates_df.select("other.*").columns == [
        "primary_description",
        "latitude",
        "longitude",
        "event_time",
    ]


def test_initial_incidents_are_found_in_one_shuffle_without_joining_back(
    sparse_city, shuffles_of, monkeypatch
):
    def spy_materialize(result, materialize=near_repeats.materialize):
        shuffle_counts.append(len(shuffles_of(result)))
        return materialize(result)

    shuffle_counts = []
    monkeypatch.setattr(near_repeats, "materialize", spy_materialize)
    assert (
        sum(
            "latitude" in shuffle
            for shuffle in shuffles_of(near_repeat_rates(sparse_city))
        )
        == 1
    )
    assert shuffle_counts == [1, 1]


@pytest.mark.parametrize("crowd", [1, 3_000])
def test_near_repeats_handle_boundaries_duplicates_and_null_categories(spark, crowd):
    """With a large cluster, only that cluster's grid cell is a hot key. Without one, every cell is."""
    followup_offsets = {
        "edge": (7, 199.9),
        "far": (1, 200.1),
        "late": (7 + 1e-8, 0),
        "at once": (0, 1),
        "week": (7, 0),
    }
    incidents = [incident(step / 100, category="crowd") for step in range(crowd)]
    for category, (days, metres) in followup_offsets.items():
        incidents += [incident(category=category), incident(days, metres, category)] * 2
    incidents += [incident(30, category="border"), incident(31, 150, "border")]
    # A null category never matches across grid cells. In its own cell it matches only each half week's first incident.
    incidents += [
        incident(days, metres, None)
        for days, metres in [(1, 0), (2, 0), (2, 199), (8.5, 0)]
    ]
    assert collect_sorted_rows(
        near_repeat_rates(make_frame(spark, incidents, SCHEMA))
    ) == [
        ("2023-01", None, 4, 1, 0.25),
        ("2023-01", "at once", 4, 0, 0.0),
        ("2023-01", "border", 1, 0, 0.0),
        ("2023-01", "crowd", crowd, crowd - 1, (crowd - 1) / crowd),
        ("2023-01", "edge", 4, 2, 0.5),
        ("2023-01", "far", 4, 0, 0.0),
        ("2023-01", "late", 4, 0, 0.0),
        ("2023-01", "week", 4, 2, 0.5),
        ("2023-02", "border", 1, 1, 1.0),
    ]


def test_address_with_one_incident_is_shuffled_once(sparse_city):
    assert (
        sum(map(sum, shuffle_partition_sizes(repeat_addresses(sparse_city))))
        == sparse_city.count()
    )


@pytest.mark.parametrize("seconds_apart", [0, 600])
def test_hot_address_is_spread_across_partitions(spark, seconds_apart):
    incidents_df = spark.range(20_000, numPartitions=32).select(
        F.floor(F.col("id") / 19_000).cast("double").alias("latitude"),
        F.lit(0.0).alias("longitude"),
        F.timestamp_seconds(F.col("id") * seconds_apart).alias("event_time"),
        F.lit(True).alias("domestic"),
    )
    assert (
        max(map(max, shuffle_partition_sizes(repeat_addresses(incidents_df))))
        < 20_000 / 2
    )


@pytest.mark.parametrize("hot", ["false", "latitude = 1", "true"])
def test_repeat_addresses_match_reference_regardless_of_hot_keys(spark, hot):
    rng = random.Random(6)
    incidents = []
    expected = []
    for latitude, count in [(None, 3), (0.0, 1), (1.0, 60), (2.0, 2), (3.0, 12)]:
        days = sorted(
            rng.randrange(-30, 30) * 15 + rng.choice([0, 0, 1e-8]) for _ in range(count)
        )
        times = [utc("1970-01-01") + timedelta(days=day) for day in days]
        flags = [rng.choice([True, False, None]) for _ in times]
        incidents += [
            incident(latitude=latitude, event_time=time, domestic=flag)
            for time, flag in zip(times, flags)
        ]
        repeats_within_30_days = sum(
            later - earlier <= timedelta(days=30) for earlier, later in pairwise(times)
        )
        if count > 1:
            expected.append(
                (
                    latitude,
                    -87.63,
                    count,
                    flags.count(True),
                    times[0],
                    times[-1],
                    repeats_within_30_days,
                )
            )
    incidents += [incident(latitude=4.0), incident(latitude=4.0, event_time=None)]
    expected.append((4.0, -87.63, 2, 0, utc("2023-01-01"), utc("2023-01-01"), 0))

    source_df = make_frame(spark, rng.sample(incidents, len(incidents)), SCHEMA)
    hot_addresses_df = source_df.select("latitude", "longitude").distinct().filter(hot)
    assert collect_sorted_rows(repeat_addresses(source_df)) == expected
    assert (
        collect_sorted_rows(repeat_addresses(source_df, records=hot_addresses_df))
        == expected
    )


def test_category_cooccurrence_drops_date_text_before_shuffle(
    spark, data_dirs, monkeypatch, capsys
):
    monkeypatch.setattr(
        repeats, "materialize", lambda baskets_df: baskets_df.explain() or baskets_df
    )
    places.category_cooccurrence(spark, data_dirs["realistic"])
    post_shuffle, _, pre_shuffle = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(incident_id"
    )
    assert "date_text" in pre_shuffle and "date_text" not in post_shuffle


def test_latest_record_without_valid_date_or_location_supersedes_earlier_records(spark):
    corrections = {
        "moved": {"date_text": "2023-02-01T00:00:00.000Z", "iucr": None},
        "resent": {},
        "impossible": {"date_text": "2023-02-30T00:00:00.000Z"},
        "undated": {"date_text": None},
        "unplaced": {"latitude": math.nan},
        " ": {},
        None: {},
    }
    originals = [
        record("2023-01-01", incident_id=incident_id) for incident_id in corrections
    ]
    records_df = records_frame(
        spark,
        [*originals, *(row | corrections[row["incident_id"]] for row in originals)],
    )
    expected = [
        ("moved", "2023-02-01T00:00:00.000Z", 41.88, -87.63, None, utc("2023-02-01")),
        (
            "resent",
            "2023-01-01T00:00:00.000Z",
            41.88,
            -87.63,
            "0110",
            utc("2023-01-01"),
        ),
    ]
    assert collect_sorted_rows(get_latest_geolocated(records_df, "iucr")) == expected

    # An existing event_time column is used only when explicitly requested.
    timestamped_df = records_df.withColumn("event_time", F.col("received_at"))
    assert (
        collect_sorted_rows(get_latest_geolocated(timestamped_df, "iucr")) == expected
    )
    assert (
        collect_sorted_rows(
            get_latest_geolocated(timestamped_df, "event_time"), "event_time"
        )
        == [(utc("2023-03-01"),)] * 4
    )


@pytest.mark.parametrize(
    "report", [near_repeat_rates, repeat_addresses, category_pairs]
)
def test_empty_input_returns_empty_report(spark, report):
    assert collect_sorted_rows(report(make_frame(spark, [], SCHEMA))) == []
