"""Read the decoded incident stream and apply watermarks and event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.operators.codes import enrich
from beatledger.operators.lateness import GRACE_DAYS
from beatledger.operators.messages import decode_well_formed_records
from beatledger.operators.records import filter_countable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic

WINDOW_BOUNDS = ("window_start", "closes_after")


def read_incident_stream(source: Topic, code_file: CodeFile) -> DataFrame:
    """Stream the topic's countable incidents, enriched from a snapshot of the code file. Drop invalid messages."""
    messages = source.read_stream()
    return enrich(
        filter_countable(decode_well_formed_records(messages)),
        code_file.load(messages.sparkSession),
    )


def with_grace_watermark(incidents: DataFrame, days: int = GRACE_DAYS) -> DataFrame:
    """Add a watermark that keeps each window open until the maximum event time is ``days`` days past its end."""
    return incidents.withWatermark("event_time", f"{days} days")


def assign_windows(
    incidents: DataFrame, days: int, slide_days: int | None = None
) -> DataFrame:
    """Assign incidents to epoch-aligned windows with the default watermark. Group the result by ``WINDOW_BOUNDS``."""
    window = F.window("event_time", f"{days} days", f"{slide_days or days} days")
    return with_window_bounds(
        with_grace_watermark(incidents).withColumn("window", window),
        F.col("window.start"),
        F.col("window.end"),
    )


def with_window_bounds(
    watermarked_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Add ``WINDOW_BOUNDS`` grouping columns so that the ``event_time`` watermark can finalize arbitrary windows.

    ``F.window`` only supports fixed-length windows. Propagating the event-time column's metadata, as ``F.window`` does,
    gives custom windows the same late-data handling, final output and state eviction.
    """
    # The watermark starts at the Unix epoch, so a pre-1970 window would be late even in the first batch.
    closes_after = F.greatest(end, F.timestamp_seconds(F.lit(1)))
    metadata = watermarked_df.schema["event_time"].metadata
    return watermarked_df.select(
        "*",
        start.alias("window_start"),
        closes_after.alias("closes_after", metadata=metadata),
    )
