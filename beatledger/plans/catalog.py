"""The ready-made queries by name, and the DuckDB statements that say the same."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from beatledger.plans import (
    alerts,
    ingest,
    models,
    places,
    quality,
    rollups,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (ingest, rollups, alerts, streams, serving, quality, places, models)

_SQL = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(query: Query) -> bool:
    return (_SQL / f"{query.__name__}.sql").is_file()


def build_duckdb_sql(query: Query) -> str:
    """Give one statement over views named after the stored tables, with the ``sql/shared`` relations that it uses."""
    shared = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL / "shared").iterdir()
    }
    needed: dict[str, str] = {}

    def include(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared and name not in needed:
                include(shared[name])
                needed[name] = f"{name} AS MATERIALIZED (\n{shared[name]})"

    body = (_SQL / f"{query.__name__}.sql").read_text("utf-8")
    include(body)
    relations = ",\n".join(needed.values())
    return f"WITH {relations}\nSELECT * FROM (\n{body})" if needed else body
