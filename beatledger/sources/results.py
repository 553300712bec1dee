"""Read published results from folder topics as typed rows, including each message's ``seq``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.measures import ROLLUP_COUNTS
from beatledger.operators.alerts import ALERT_COLUMNS
from beatledger.operators.envelopes import parse_envelopes
from beatledger.operators.rollups import ROLLUP_KEY
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT
from beatledger.sources.topics import FolderTopic


def read_published_rollups(topic: FolderTopic, *header_counts: str) -> DataFrame:
    header_schema = ", ".join(
        ["window_start timestamp", *(f"{name} bigint" for name in header_counts)]
    )
    parsed = parse_envelopes(topic.read(header_schema), ROLLUP_FORMAT)
    return parsed.select(
        "seq",
        *ROLLUP_KEY,
        F.col("msg_key").alias("id"),
        "year_month",
        *ROLLUP_COUNTS,
        *header_counts,
    )


def read_published_alerts(topic: FolderTopic, *header_counts: str) -> DataFrame:
    parsed = parse_envelopes(
        topic.read(", ".join(f"{name} bigint" for name in header_counts)), ALERT_FORMAT
    )
    window_bounds = {
        name: F.col(name).cast("timestamp") for name in ("window_start", "window_end")
    }
    return parsed.withColumns(window_bounds).select(
        "seq", *ALERT_COLUMNS, *header_counts
    )
