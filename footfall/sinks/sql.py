"""SQL output tables written through JDBC.

Spark's JDBC writer commits per task, so a retried task or batch would duplicate rows. Executors therefore write to
``<name>_staging`` in parallel, and a single database transaction inserts the deduplicated rows into the target.
The same transaction records the load name in ``<name>_loads``, so the target itself needs no key or extra column.
No rows pass through the driver. The database's JDBC jar must be on Spark's classpath.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import closing
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from footfall.functions.clock import DAY_MS, epoch_ms
from footfall.sinks.layouts import Layout
from footfall.workspace import scratch_space

# Override this limit with the JDBC option "numPartitions".
MAX_CONNECTIONS = 8

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_LEDGER = Layout("load_name string", key=("load_name",))

# Databases cannot compare or index Spark's default type for strings, so string keys use a bounded VARCHAR.
_TEXT_KEY_TYPE = "VARCHAR(512)"

log = logging.getLogger(__name__)


class SqlTable:
    """A SQL table with idempotent writes, created on first use."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        layout: Layout,
        options: Mapping[str, str] | None = None,
    ):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.url = url
        self.name = name
        self.layout = layout
        self.options = dict(options or {})
        self._quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier

    @cached_property
    def spelling(self) -> dict[str, str]:
        """Map lowercase column names to their casing in the database, creating the table if it does not exist."""
        self._create(self.name, self.layout)
        return {
            name.lower(): name for name in self._read(self.name, self.options).columns
        }

    def read(self) -> DataFrame:
        """Read the table. Set Spark's ``partitionColumn`` options to read a large table in parallel."""
        columns = self._columns()
        return (
            self._read(self.name, self.options)
            .toDF(*columns)
            .select(self.layout.columns)
        )

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows, skipping existing keys or, for a keyless table, a ``load`` that was already committed."""
        if self.layout.key:
            self.append_missing(rows)
        elif load is None:
            self._move(rows)
        elif (
            self._read(self._ledger, self._connection_options)
            .where(col("load_name") == load)
            .isEmpty()
        ):
            escaped_name = load.replace("'", "''")
            self._move(
                rows,
                before=lambda _: [
                    f"INSERT INTO {self._ledger} VALUES ('{escaped_name}')"
                ],
            )

    def append_missing(self, rows: DataFrame, among: Column | None = None) -> None:
        """Append only the rows whose keys are not yet in the table. ``among`` is ignored because the key is indexed."""
        self._move(
            rows,
            only_if=f"NOT EXISTS (SELECT 1 FROM {self.name} WHERE {self._same_key()})",
        )

    def upsert(self, rows: DataFrame, load: str | None = None) -> None:
        """Insert or replace rows by key."""
        delete_sql = f"DELETE FROM {self.name} WHERE EXISTS"
        key_condition = self._same_key()
        self._move(
            rows,
            before=lambda staged: [
                f"{delete_sql} (SELECT 1 FROM {staged} AND {key_condition})"
            ],
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._move(rows, before=lambda _: [f"DELETE FROM {self.name}"])

    def replace_partitions(self, rows: DataFrame, day: Collection[date]) -> None:
        """Overwrite the given UTC days, based on the ``date`` column, with ``rows``."""
        date_column = self._quoted(self._columns()["date"])
        timestamp = self.spark._jvm.java.sql.Timestamp
        day_starts_ms = [epoch_ms(value.isoformat()) for value in day]
        delete_statements = [
            f"DELETE FROM {self.name} WHERE {date_column} >= {{ts '{timestamp(start_ms)}'}} "
            f"AND {date_column} < {{ts '{timestamp(start_ms + DAY_MS)}'}}"
            for start_ms in day_starts_ms
        ]
        self._move(rows, before=lambda _: delete_statements)

    def _columns(self) -> dict[str, str]:
        if set(self.spelling) != set(self.layout.columns):
            raise ValueError(
                f"{self.name} is a table of another layout than ({self.layout.schema})"
            )
        return self.spelling

    def _move(
        self,
        rows: DataFrame,
        before: Callable[[str], Sequence[str]] = lambda _: (),
        only_if: str = "1 = 1",
    ) -> None:
        """Stage the rows, then run the ``before`` statements and insert rows matching ``only_if`` atomically."""
        target_columns = ", ".join(
            self._quoted(self._columns()[name]) for name in self.layout.columns
        )
        columns = ", ".join(map(self._quoted, self.layout.columns))
        attempt_id = uuid.uuid4().int >> 65
        staged = f"{self._staging} WHERE {self._quoted('attempt')} = {attempt_id}"
        dedup_sql = f"SELECT DISTINCT {columns}, {self._quoted('row_no')} FROM {staged} AND {only_if}"
        try:
            with scratch_space(self.spark) as materialize:
                rows = self.layout.conform(rows).withColumns(
                    {"attempt": lit(attempt_id), "row_no": lit(0)}
                )
                if not self.layout.key:
                    # Materialize row IDs to distinguish identical input rows from duplicates caused by task retries.
                    rows = materialize(
                        rows.withColumn("row_no", monotonically_increasing_id()),
                        "numbered",
                    )
                self._writer(rows, self._staging).mode("append").save()
            insert_sql = f"INSERT INTO {self.name} ({target_columns}) SELECT {columns} FROM ({dedup_sql}) once_each"
            log.info(
                "changed %d rows of %s",
                self._transaction(*before(staged), insert_sql),
                self.name,
            )
        finally:
            self._transaction(f"DELETE FROM {staged}")

    @cached_property
    def _staging(self) -> str:
        layout = Layout(
            f"{self.layout.schema}, attempt bigint, row_no bigint", self.layout.key
        )
        return self._create(f"{self.name}_staging", layout, is_unique=False)

    @cached_property
    def _ledger(self) -> str:
        return self._create(f"{self.name}_loads", _LEDGER)

    @property
    def _connection_options(self) -> dict[str, str]:
        """The JDBC options, excluding those that partition reads of the target table."""
        partition_options = "partitioncolumn", "lowerbound", "upperbound"
        return {
            name: value
            for name, value in self.options.items()
            if name.lower() not in partition_options
        }

    def _create(self, name: str, layout: Layout, is_unique: bool = True) -> str:
        """Create a table if it does not exist, optionally with a unique key index to avoid full scans on write."""
        writer = self._writer(layout.no_rows(self.spark), name)
        if text_keys := [
            f"{column} {_TEXT_KEY_TYPE}"
            for column in layout.key
            if layout.types[column] == "string"
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(text_keys))
        try:
            writer.save()
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
        else:
            if is_unique and layout.key:
                key_columns = ", ".join(map(self._quoted, layout.key))
                self._transaction(
                    f"CREATE UNIQUE INDEX {name.replace('.', '_')}_key ON {name} ({key_columns})"
                )
        return name

    def _read(self, table: str, options: Mapping[str, str]) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, dbtable=table, **options)
            .load()
        )

    def _writer(self, rows: DataFrame, table: str):
        options = {"numPartitions": MAX_CONNECTIONS, **self._connection_options}
        return rows.write.format("jdbc").options(url=self.url, dbtable=table, **options)

    def _same_key(self) -> str:
        return " AND ".join(
            f"{self.name}.{self._quoted(self._columns()[name])} = {self._staging}.{self._quoted(name)}"
            for name in self.layout.required_key()
        )

    def _transaction(self, *statements: str) -> int:
        """Execute the statements in one transaction and return the number of rows affected by the last one."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    update_counts = [
                        jdbc_statement.executeUpdate(sql) for sql in statements
                    ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return update_counts[-1]
