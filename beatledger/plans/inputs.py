"""Shared inputs for the built-in queries, loaded from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.codes import clean_codes, enrich, split_code_lines
from beatledger.operators.execution import materialize, global_aggregate
from beatledger.operators.exports import Exports
from beatledger.operators.records import filter_countable, get_latest_geolocated
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT, ResultFormat
from beatledger.session import parallelism, new_work_folder
from beatledger.sinks.text_files import write_text_files
from beatledger.sources.code_file import CodeFile
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.tables import read_table, table_path
from beatledger.sources.topics import FolderTopic
from beatledger.storage import StoragePath

_CODE_FILE_NAME = "offence-codes.csv"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived records without validation."""
    return read_table(spark, data_dir, "incidents")


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the code lookup table stored with the archive."""
    return materialize(clean_codes(read_table(spark, data_dir, "offence_codes")))


def load_revised_codes(
    spark: SparkSession, data_dir: str, honour_quotes: bool = True
) -> DataFrame:
    """Load and clean the revised code lookup table used by the live feeds."""
    lines = read_table(spark, data_dir, "code_lines")
    data_lines = lines.filter(
        F.col("line_no") > global_aggregate(lines, F.min("line_no"))
    )
    return materialize(clean_codes(split_code_lines(data_lines, honour_quotes)))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived records that have a district and a valid date."""
    return filter_countable(records(spark, data_dir))


def load_enriched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(incidents(spark, data_dir), codes(spark, data_dir))


def load_geolocated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich the latest version of each archived incident, if it has coordinates and a valid date."""
    return enrich(
        get_latest_geolocated(records(spark, data_dir), "iucr"), codes(spark, data_dir)
    )


def exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports.from_lines(read_table(spark, data_dir, "incident_lines"))


def load_result_messages(
    spark: SparkSession, data_dir: str
) -> dict[ResultFormat, DataFrame]:
    return {
        result: read_table(spark, data_dir, f"{result.name}_messages")
        for result in (ROLLUP_FORMAT, ALERT_FORMAT)
    }


def topic(
    spark: SparkSession, data_dir: str, name: str = "incident_messages"
) -> FolderTopic:
    """Expose a stored message table as a topic that can be streamed in place."""
    return FolderTopic(spark, table_path(data_dir, name))


def restore_export_folder(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Rebuild the export folder by writing the stored lines verbatim under their original file names."""
    folder = new_work_folder(spark, "exports")
    write_text_files(
        read_table(spark, data_dir, "incident_lines"), folder, parallelism(spark)
    )
    return ExportFolder(folder, restored=True)


def code_file(spark: SparkSession, data_dir: str) -> CodeFile:
    """Rebuild the offence-code file by writing the stored code lines verbatim."""
    folder = StoragePath(spark, new_work_folder(spark, "codes"))
    lines = read_table(spark, data_dir, "code_lines").withColumn(
        "file_name", F.lit(_CODE_FILE_NAME)
    )
    write_text_files(lines, str(folder), tasks=1)
    file_path = folder / _CODE_FILE_NAME
    if not file_path.exists():
        file_path.write_text("")
    return CodeFile(str(file_path), allow_empty=True)
