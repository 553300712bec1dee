"""Alerting for districts whose share of index crimes in a window exceeds a threshold."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.measures import percentage, build_share_aggregates
from beatledger.functions.times import add_days, window_start

SHARE_KEY = ("window_start", "district")
SHARE_COUNTS = ("fbi_index_crimes", "total_crimes")
ALERT_COLUMNS = (
    "window_start",
    "window_end",
    "district",
    *SHARE_COUNTS,
    "fbi_percentage",
)


@dataclass(frozen=True)
class AlertRule:
    """Alert when the index-crime percentage is strictly above ``threshold`` in an epoch-aligned window of ``days``.

    There is no minimum count, so a single index crime in an otherwise empty window triggers an alert.
    """

    days: int = 7
    threshold: float = 60.0

    def __post_init__(self):
        if not isinstance(self.days, int) or self.days < 1:
            raise ValueError(
                f"The window must be a whole number of days, at least 1, not {self.days!r}"
            )
        if not 0 <= self.threshold <= 100:
            raise ValueError(
                f"The threshold must be a percentage from 0 to 100, not {self.threshold!r}"
            )

    def fires(
        self,
        index_crimes: Column | str = "fbi_index_crimes",
        total: Column | str = "total_crimes",
    ) -> Column:
        """Return a boolean column that is true when the counts trigger an alert. Empty windows yield false."""
        return F.coalesce(
            percentage(index_crimes, total) > self.threshold, F.lit(False)
        )


DEFAULT_ALERT_RULE = AlertRule()


def with_alert_window(incidents: DataFrame, days: int) -> DataFrame:
    return incidents.withColumn("window_start", window_start("event_time", days))


def with_share(counts: DataFrame, days: int) -> DataFrame:
    """Add ``window_end`` and the unrounded ``fbi_percentage`` to windowed counts."""
    return counts.withColumns(
        {
            "window_end": add_days("window_start", days),
            "fbi_percentage": percentage(*SHARE_COUNTS),
        }
    )


def compute_index_shares(
    incidents: DataFrame, days: int = DEFAULT_ALERT_RULE.days
) -> DataFrame:
    """Return the index-crime share for every district and window with at least one countable, enriched incident."""
    counts = (
        with_alert_window(incidents, days)
        .groupBy(*SHARE_KEY)
        .agg(*build_share_aggregates())
    )
    return with_share(counts, days).select(*ALERT_COLUMNS)


def with_city_share(shares: DataFrame) -> DataFrame:
    """Add ``city_percentage``, the index-crime share across all districts in the same window."""
    city_window = Window.partitionBy("window_start")
    return shares.withColumn(
        "city_percentage",
        percentage(*(F.sum(name).over(city_window) for name in SHARE_COUNTS)),
    )


def find_alerts(
    incidents: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return every district and window whose final index-crime share exceeds the rule's threshold."""
    return compute_index_shares(incidents, rule.days).filter(rule.fires())
