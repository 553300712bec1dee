"""Exact, per-record detection of late-arriving data.

A district's stream time is the maximum event time seen for it so far. A record is late if, on arrival, the stream time
has reached its window's end plus the grace period. Unlike a watermark, this does not depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.times import add_days, window_end
from beatledger.operators.alerts import DEFAULT_ALERT_RULE
from beatledger.operators.ordering import OrderedGroups, max_before
from beatledger.operators.rollups import ROLLUP_DAYS

GRACE_DAYS = 1


def with_stream_time(incidents: DataFrame) -> DataFrame:
    """Add the district's ``stream_time`` just before each incident arrived; null for its first incident."""
    return OrderedGroups(incidents, ["district"], "seq").scan(
        incidents, stream_time=max_before("event_time")
    )


def is_late(
    window_days: int, grace_days: int = GRACE_DAYS, time: str = "event_time"
) -> Column:
    """Check whether the window containing ``time`` has closed as of ``stream_time``."""
    closes_at = add_days(window_end(time, window_days), grace_days)
    return F.coalesce(closes_at <= F.col("stream_time"), F.lit(False))


def drop_late(
    incidents: DataFrame, window_days: int, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Keep the countable incidents that arrived before their ``window_days`` window closed."""
    return (
        with_stream_time(incidents)
        .filter(~is_late(window_days, grace_days))
        .select(*incidents.columns)
    )


def find_late_records(
    incidents: DataFrame,
    alert_days: int = DEFAULT_ALERT_RULE.days,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return the countable incidents that arrived late for their alert window, their rollup window or both."""
    return (
        with_stream_time(incidents)
        .select(
            "seq",
            "district",
            "event_time",
            "stream_time",
            is_late(alert_days, grace_days).alias("late_for_alert"),
            is_late(ROLLUP_DAYS, grace_days).alias("late_for_rollup"),
        )
        .filter(F.col("late_for_alert") | F.col("late_for_rollup"))
    )
