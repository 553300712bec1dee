"""Readers for tables in a data directory, each stored as a Parquet file or directory named ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data from any path using the ``incidents`` table schema."""
    return spark.read.schema(TABLE_SCHEMAS["incidents"]).parquet(path)
