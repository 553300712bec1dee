"""Test the query plan and session properties that affect scalability."""

from types import SimpleNamespace

import pytest

from beatledger.operators.execution import broadcast_if_small
from beatledger.plans import alerts, ingest, inputs, quality, rollups
from beatledger.session import session_settings, get_shared_folder


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures the physical plan with auto-broadcast disabled, to simulate large tables."""

    def explain(df):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [alerts.district_alerts, rollups.category_rollup, rollups.calendar_month_rollup],
)
def test_aggregation_uses_one_pruned_scan_one_date_parse_and_one_shuffle(
    spark, data_dirs, plan_of, query
):
    plan = plan_of(query(spark, data_dirs["realistic"]))
    assert (
        plan.count("FileScan")
        == plan.count("RLIKE")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "BroadcastHashJoin" in plan and "partial_count" in plan
    assert "PushedFilters: [IsNotNull(district)]" in plan
    assert "latitude" not in plan and "Python" not in plan


def test_csv_lines_are_split_once_and_never_shuffled(spark, data_dirs, plan_of):
    plan = plan_of(inputs.exports(spark, data_dirs["realistic"]).accepted())
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange hashpartitioning" not in plan


def test_enrichment_does_not_shuffle(spark, data_dirs, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        ingest.incident_enrich(spark, data_dirs["realistic"])
    )


def test_audit_sample_applies_partial_limit_before_shuffle(spark, data_dirs, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        quality.audit_sample(spark, data_dirs["realistic"])
    )


def test_lookup_over_size_limit_is_not_broadcast(spark, plan_of):
    def join_lookup(limit_bytes):
        return spark.range(10).join(
            broadcast_if_small(spark.range(1_000), limit_bytes), "id"
        )

    assert "BroadcastHashJoin" in plan_of(join_lookup(1_000_000))
    assert "Broadcast" not in plan_of(join_lookup(1_000))
    assert join_lookup(1_000).count() == 10


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    original_conf = spark.conf.getAll
    with session_settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf
