"""JDBC-backed serving table.

Spark's JDBC writer does not support upserts, so executors write each batch to a staging table in parallel, and a single
SQL statement then merges the staged rows into the serving table.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from beatledger.operators.envelopes import MAX_KEY_LENGTH
from beatledger.operators.serving import ORDER_COLUMNS, collapse_updates
from beatledger.schemas import ResultFormat
from beatledger.sinks.serving_table import ServingTable

MAX_CONNECTIONS = 16


class UpsertStatements:
    """SQL builder for a result format. Uses ``ON DUPLICATE KEY UPDATE`` for MySQL and standard ``MERGE`` otherwise."""

    def __init__(self, url: str, result: ResultFormat):
        self._mysql = url.startswith("jdbc:mysql:")
        self._result = result
        self._types = {
            "id": f"VARCHAR({MAX_KEY_LENGTH})",
            **{
                field.name: (
                    f"VARCHAR({field.max_length})"
                    if field.max_length
                    else field.serving_type.upper()
                )
                for field in result.fields
            },
            result.inserted_at: "TIMESTAMP",
            **dict.fromkeys(ORDER_COLUMNS, "BIGINT"),
        }

    def quote(self, name: str) -> str:
        quote_char = "`" if self._mysql else '"'
        return quote_char + name.replace(quote_char, 2 * quote_char) + quote_char

    def create(self, table: str, keyed: bool = True) -> str:
        columns = ", ".join(
            f"{self.quote(name)} {sql_type} NOT NULL"
            for name, sql_type in self._types.items()
        )
        primary_key = f", PRIMARY KEY ({self.quote('id')})" if keyed else ""
        # MySQL's default collation is case- and accent-insensitive, so distinct keys could collide.
        collation = " COLLATE utf8mb4_0900_bin" if self._mysql else ""
        return f"CREATE TABLE {self.quote(table)} ({columns}{primary_key}){collation}"

    def merge(self, table: str, staging_table: str) -> str:
        target = self.quote(table)
        source = self.quote(staging_table)
        key, insert_order, write_order = map(self.quote, ("id", *ORDER_COLUMNS))
        is_earlier = f"{source}.{insert_order} < {target}.{insert_order}"
        is_later = f"{source}.{write_order} >= {target}.{write_order}"
        # MySQL evaluates assignments left to right, so the ordering columns used in the conditions must be updated last.
        conditions = {
            **dict.fromkeys(map(self.quote, self._result.columns), is_later),
            self.quote(self._result.inserted_at): is_earlier,
            insert_order: is_earlier,
            write_order: is_later,
        }
        qualifier = f"{target}." if self._mysql else ""
        assignments = ", ".join(
            f"{qualifier}{name} = CASE WHEN {condition} THEN {source}.{name} ELSE {target}.{name} END"
            for name, condition in conditions.items()
        )
        columns = ", ".join(map(self.quote, self._types))
        values = ", ".join(f"{source}.{self.quote(name)}" for name in self._types)
        if self._mysql:
            return f"INSERT INTO {target} ({columns}) SELECT {values} FROM {source} ON DUPLICATE KEY UPDATE {assignments}"
        return (
            f"MERGE INTO {target} USING {source} ON {target}.{key} = {source}.{key} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )


class JdbcServingTable(ServingTable):
    """JDBC serving table, created if missing. ``properties`` are connection properties, such as user and password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        result: ResultFormat,
        properties: Mapping[str, str] | None = None,
    ):
        super().__init__(result)
        self._spark = spark
        self._url = url
        self._name = name
        self._properties = dict(properties or {})
        self._sql = UpsertStatements(url, result)
        if not self._exists():
            self._execute(self._sql.create(name))
        elif self._layout(name) != self._own_layout():
            raise ValueError(
                f"The table {name} has other columns than those of {result.name}s: {self._layout(name)}"
            )

    def upsert(self, updates: DataFrame) -> None:
        quote = self._sql.quote
        with self._staging_table(keyed=False) as raw_table, self._staging_table(
            keyed=True
        ) as deduped_table:
            writer = collapse_updates(updates, self.result).write.option(
                "numPartitions", MAX_CONNECTIONS
            )
            writer.jdbc(self._url, quote(raw_table), "append", self._properties)
            # Deduplicate first: if an executor is lost just after committing, the retried task writes its rows again.
            self._execute(
                f"INSERT INTO {quote(deduped_table)} SELECT DISTINCT * FROM {quote(raw_table)}"
            )
            self._execute(self._sql.merge(self._name, deduped_table))

    def read_with_orders(self) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, self._sql.quote(self._name), properties=self._properties
        )

    def _exists(self) -> bool:
        with self._connect() as connection:
            with closing(
                connection.getMetaData().getTables(
                    connection.getCatalog(), None, self._name, None
                )
            ) as tables:
                return tables.next()

    def _layout(self, name: str) -> list[tuple[str, int, int, int]]:
        """Return the table schema as sorted (column name, JDBC type, length or precision, scale) tuples."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self._sql.quote(name)} WHERE 1 = 0"
            ).getMetaData()
            getters = (
                metadata.getColumnName,
                metadata.getColumnType,
                metadata.getPrecision,
                metadata.getScale,
            )
            return sorted(
                tuple(getter(i) for getter in getters)
                for i in range(1, metadata.getColumnCount() + 1)
            )

    def _own_layout(self) -> list[tuple[str, int, int, int]]:
        with self._staging_table(keyed=False) as reference_table:
            return self._layout(reference_table)

    def _execute(self, sql: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _staging_table(self, keyed: bool) -> Iterator[str]:
        name = f"{self._name}_staging_{uuid.uuid4().hex[:12]}"
        self._execute(self._sql.create(name, keyed))
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {self._sql.quote(name)}")

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection
