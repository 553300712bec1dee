"""Ingestion of CSV exports, topic messages and the code file, and the tables that store them."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.functions.times import year_month
from beatledger.jobs.archive import IncidentArchive
from beatledger.jobs.current_incidents import CurrentIncidents
from beatledger.jobs.dead_letters import replay_dead_letters
from beatledger.jobs.load import load_folder
from beatledger.jobs.quarantine import decode_with_dead_letters, quarantine_lines
from beatledger.operators.codes import enrich
from beatledger.operators.exports import build_file_manifest
from beatledger.operators.history import build_version_history
from beatledger.operators.messages import assign_event_times
from beatledger.operators.records import validate, with_event_time
from beatledger.plans import inputs
from beatledger.session import new_work_folder
from beatledger.sources.tables import read_table
from beatledger.sources.topics import FolderTopic


def folder_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export folder into a topic, write the audit, and return the published keyed JSON messages."""
    topic = FolderTopic(spark, new_work_folder(spark, "incident-topic"))
    audit = load_folder(spark, inputs.restore_export_folder(spark, data_dir), topic)
    audit.write.parquet(new_work_folder(spark, "load-audit"))
    return topic.read("file_name string").select("file_name", "msg_key", "msg_value")


def input_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loader's input files in read order, flagging those with a non-standard header."""
    return build_file_manifest(read_table(spark, data_dir, "incident_lines"))


def csv_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed export lines into typed records, using each file's own header."""
    return (
        inputs.restore_export_folder(spark, data_dir)
        .read(spark)
        .well_formed()
        .drop("line_no")
    )


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the loader skips, with their source location and rejection reason."""
    return quarantine_lines(
        inputs.exports(spark, data_dir), new_work_folder(spark, "line-quarantine")
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and skipped lines per export file and overall, with the success rate."""
    exports = inputs.exports(spark, data_dir)
    return exports.audit(exports.accepted())


def incident_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record's routing key and its loader and analytics validation statuses."""
    return validate(inputs.records(spark, data_dir)).select(
        "seq", "routing_key", "loader_verdict", "analytics_verdict"
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every incident message, storing those that fail analytics validation as dead letters."""
    messages = read_table(spark, data_dir, "incident_messages")
    return decode_with_dead_letters(messages, new_work_folder(spark, "dead-letters"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay dead letters with a non-standard date format or field name, and return every outcome."""
    folder = new_work_folder(spark, "dead-letters")
    decode_with_dead_letters(
        read_table(spark, data_dir, "incident_messages"), f"{folder}/store"
    )
    outcomes = replay_dead_letters(
        spark,
        f"{folder}/store",
        f"{folder}/journal",
        FolderTopic(spark, f"{folder}/topic"),
    )
    return outcomes.select(
        "seq", "outcome", "mended.incident_id", "mended.district", "mended.event_time"
    )


def event_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign event times from the message date, falling back to receipt time, then the partition's running maximum."""
    return assign_event_times(read_table(spark, data_dir, "incident_messages"))


def code_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offence-code file as a lookup table with one row per normalised code."""
    return inputs.code_file(spark, data_dir).load(spark)


def incident_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every archived record with its event time, category, description and index flag."""
    enriched = enrich(
        with_event_time(inputs.records(spark, data_dir)), inputs.codes(spark, data_dir)
    )
    month = year_month("event_time").alias("year_month")
    return enriched.select(
        "seq",
        "district",
        "iucr",
        "event_time",
        month,
        "primary_description",
        "secondary_description",
        "is_index",
    )


def incident_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid records by month, quarantine invalid ones, and return a summary of the write."""
    archive = IncidentArchive(spark, new_work_folder(spark, "archive"))
    archive.write(inputs.records(spark, data_dir), inputs.codes(spark, data_dir))
    return archive.summary()


def incident_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current-incidents table from the archive, upsert the exports by ID, and return the table."""
    table = CurrentIncidents(spark, new_work_folder(spark, "current-incidents"))
    table.seed(inputs.records(spark, data_dir))
    table.merge_exports(inputs.exports(spark, data_dir))
    return table.read()


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions of each incident with their validity intervals (SCD Type 2)."""
    return build_version_history(inputs.records(spark, data_dir)).select(
        "incident_id",
        "version_no",
        "seq",
        "iucr",
        "arrest",
        "district",
        "valid_from",
        "valid_to",
    )
