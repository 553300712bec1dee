"""Record-level rules for incidents: type parsing, validation, event time, filtering and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.formats import PARSERS_BY_TYPE
from beatledger.functions.geo import (
    LOCATION_COLUMNS,
    COORDINATE_LIMITS,
    is_valid_coordinate,
    has_valid_coordinates,
)
from beatledger.functions.text import is_blank
from beatledger.functions.times import parse_timestamp
from beatledger.operators.execution import with_column_once
from beatledger.schemas import RECORD_FIELDS, RecordField

OK = "ok"
MALFORMED = "malformed"


def with_typed_fields(
    df: DataFrame, text_of: Callable[[RecordField], Column], intact: Column
) -> DataFrame:
    """Parse the nine record columns from text and add ``well_formed``: ``intact`` is true and every field parses."""
    raw_fields = df.withColumns(
        {field.column: text_of(field) for field in RECORD_FIELDS}
    )
    well_formed, parsed_values = intact, {}
    for field in RECORD_FIELDS:
        if parser := PARSERS_BY_TYPE.get(field.sql_type):
            parsed_values[field.column], is_parseable = parser(F.col(field.column))
            well_formed &= is_parseable
    return with_column_once(raw_fields, "well_formed", well_formed).withColumns(
        parsed_values
    )


def loader_status() -> Column:
    """Return the first loader validation rule that a record fails, or ``ok``. The date format is not checked here."""
    return (
        F.when(is_blank(F.col("incident_id")), "blank_id")
        .when(is_blank(F.col("date_text")), "blank_date")
        .when(~is_valid_coordinate("latitude"), "bad_latitude")
        .when(~is_valid_coordinate("longitude"), "bad_longitude")
        .otherwise(OK)
    )


def analytics_status() -> Column:
    """Return the reason a record is excluded from rollups and alerts, or ``ok``. An empty district string is valid."""
    return (
        F.when(F.col("district").isNull(), "no_district")
        .when(F.col("event_time").isNull(), "bad_date")
        .otherwise(OK)
    )


def status_or_malformed(status: Column) -> Column:
    return F.when(F.col("well_formed"), status).otherwise(MALFORMED)


def routing_key() -> Column:
    """Key records by district to preserve per-district ordering, falling back to the ID if the district is null."""
    return F.coalesce("district", "incident_id")


def validate(records: DataFrame) -> DataFrame:
    """Add each record's routing key and its loader and analytics validation statuses."""
    return with_event_time(records).withColumns(
        {
            "routing_key": routing_key(),
            "loader_verdict": loader_status(),
            "analytics_verdict": analytics_status(),
        }
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null unless ``date_text`` is a valid date."""
    if "event_time" in records.columns:
        return records
    return with_column_once(records, "event_time", parse_timestamp(F.col("date_text")))


def fill_null_flags(records: DataFrame) -> DataFrame:
    """Replace null flags with false, so that records can be compared."""
    return records.fillna(False, ["arrest", "domestic"])


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep the records with a valid date, and add ``event_time``."""
    return with_event_time(records).filter(F.col("event_time").isNotNull())


def filter_countable(records: DataFrame) -> DataFrame:
    """Keep the records that rollups and alerts count: those with a district and a valid date. Does not deduplicate."""
    return filter_valid_dates(records.filter(F.col("district").isNotNull()))


def filter_non_blank_ids(records: DataFrame) -> DataFrame:
    """Keep the records whose ID is not blank."""
    return records.filter(~is_blank(F.col("incident_id")))


def filter_valid_coordinates(records: DataFrame) -> DataFrame:
    """Keep the records with a valid latitude and longitude."""
    # Adding zero normalises -0.0 to 0.0; streaming state compares keys by their bytes.
    return records.filter(has_valid_coordinates()).withColumns(
        {name: F.col(name) + 0.0 for name in COORDINATE_LIMITS}
    )


def get_latest_per_incident(
    records: DataFrame,
    columns: Sequence[str],
    order: Column | str = "seq",
    on_demand: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate resends and corrections, returning the given columns of the latest record for each non-blank ID.

    ``on_demand`` columns are aggregated separately. Each costs more, but is shuffled only if it is read downstream.
    """
    latest = F.max_by(F.struct(*columns), order).alias("latest")
    on_demand_aggs = (F.max_by(name, order).alias(name) for name in on_demand)
    grouped = (
        filter_non_blank_ids(records)
        .groupBy("incident_id")
        .agg(latest, *on_demand_aggs)
    )
    return grouped.select("incident_id", *on_demand, "latest.*")


def get_latest_geolocated(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each incident, if that record has valid coordinates and a valid date."""
    # Timestamps are cheaper to shuffle than text. Filter last: an invalid latest record still supersedes earlier ones.
    timestamped = with_event_time(
        records if "event_time" in columns else records.drop("event_time")
    )
    extra_cols = [name for name in columns if name != "event_time"]
    latest = get_latest_per_incident(
        timestamped,
        [*LOCATION_COLUMNS, "event_time", *extra_cols],
        on_demand=["date_text"],
    )
    return filter_valid_dates(filter_valid_coordinates(latest)).select(
        "incident_id", "date_text", *LOCATION_COLUMNS, *extra_cols, "event_time"
    )
