"""Factory for JDBC and Parquet serving tables."""

import os

from pyspark.sql import SparkSession

from beatledger.schemas import ResultFormat
from beatledger.sinks.jdbc import JdbcServingTable
from beatledger.sinks.serving_table import ParquetServingTable, ServingTable

_LOGIN_VARIABLES = {"user": "BEATLEDGER_DB_USER", "password": "BEATLEDGER_DB_PASSWORD"}


def open_serving_table(
    spark: SparkSession,
    location: str,
    result: ResultFormat,
    table_name: str | None = None,
) -> ServingTable:
    """Open a JDBC table if ``location`` is a JDBC URL, or a Parquet table under that directory otherwise.

    JDBC credentials are read from environment variables. The table name defaults to ``rollups`` or ``alerts``.
    An existing table with a different schema raises an error and is left unchanged.
    """
    table_name = table_name or f"{result.name}s"
    if not table_name.isidentifier():
        raise ValueError(
            f"A table's name may only have letters, digits and underscores, unlike {table_name!r}"
        )
    if not location.startswith("jdbc:"):
        return ParquetServingTable(spark, f"{location}/{table_name}", result)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    return JdbcServingTable(spark, location, table_name, result, credentials)
