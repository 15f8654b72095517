"""Full-table reads and writes against a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tierhouse.operators.frames import conform_to_schema
from tierhouse.sources.schemas import get_raw_schema
from tierhouse.storage.scratch import is_local_mode

# Session config key for the JDBC URL to use when a query is not given a database.
DATABASE_URL_SETTING = "spark.tierhouse.jdbc.url"

IN_MEMORY_URL_PREFIX = "jdbc:derby:memory:"
MAX_LOAD_ATTEMPTS = 3


class KeyRange(NamedTuple):
    """An inclusive key range and its row count. Both bounds are keys that exist in the table."""

    rows: int
    low: int
    high: int


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _fetch_integer_row(statement: Any, query: str) -> list[int]:
    """Execute a single-row query and return its values as integers."""
    result_set = statement.executeQuery(query)
    result_set.next()
    return [
        result_set.getLong(index + 1)
        for index in range(result_set.getMetaData().getColumnCount())
    ]


@dataclass(frozen=True)
class Database:
    """JDBC client for a standard SQL database. ``connections`` limits how many tasks connect concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def __post_init__(self) -> None:
        """Require UTC: JDBC converts timestamps using the JVM time zone, which would shift them for other clients."""
        time_zone_cls = self.spark._jvm.java.util.TimeZone
        if not self.url.startswith(
            IN_MEMORY_URL_PREFIX
        ) and not time_zone_cls.getDefault().hasSameRules(
            time_zone_cls.getTimeZone("UTC")
        ):
            raise RuntimeError(
                "run Spark's JVMs with -Duser.timezone=UTC to exchange tables with a database"
            )

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        empty_df = self.spark.createDataFrame([], schema).where("false")
        empty_df.write.jdbc(self.url, table, "ignore", dict(self.properties))

    def append_rows(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name. Each task commits independently, so a task retry may insert duplicates."""
        writer = df.repartition(self.connections).write.option(
            "batchsize", self.batch_size
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table, matching columns by name. Existing rows are preserved on failure.

        Tasks write to a staging table, which is copied to the target in one transaction if its row count matches
        the input. If an executor failure left duplicates, the load is retried.
        """
        self.create_if_absent(table, df.schema)
        columns = ", ".join(map(_quote_identifier, df.columns))
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            with self._loading_table(
                table, df
            ) as staging_table, self._transaction() as statement:
                if _fetch_integer_row(
                    statement, f"SELECT COUNT(*) FROM {staging_table}"
                ) == [expected_count]:
                    statement.executeUpdate(f"DELETE FROM {table}")
                    statement.executeUpdate(
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    return
        raise RuntimeError(f"could not load exactly {expected_count} rows for {table}")

    def read_table(
        self, table: str, schema: StructType, partition_key: str
    ) -> DataFrame:
        """Read a full table with the given schema, in parallel by ranges of the integer ``partition_key``."""
        options = {
            **self.properties,
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(self.url, table, properties=options)
        column = _quote_identifier(partition_key)
        boundaries = [
            key_range.low for key_range in self._key_ranges(table, partition_key)[1:]
        ]
        if boundaries:
            predicates = [
                f"{column} < {boundaries[0]} OR {column} IS NULL",
                *[
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in zip(boundaries, boundaries[1:])
                ],
                f"{column} >= {boundaries[-1]}",
            ]
            df = self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=options
            )
        return conform_to_schema(df, schema)

    def read_raw_tables(
        self, tables: Mapping[str, str], log_columns: Mapping[str, str] | None = None
    ) -> dict[str, DataFrame]:
        """Read each database table with the schema of the raw table it maps to, keyed by raw table name.

        ``log_columns`` maps the change log's declared column names to those in the database.
        """

        def read_raw_table(table: str, raw_table: str) -> DataFrame:
            raw_schema = get_raw_schema(raw_table)
            column_mapping = (log_columns or {}) if raw_table == "change_log" else {}
            source_schema = StructType(
                [
                    StructField(column_mapping.get(f.name, f.name), f.dataType)
                    for f in raw_schema
                ]
            )
            return self.read_table(table, source_schema, source_schema.names[0]).toDF(
                *raw_schema.names
            )

        return {
            raw_table: read_raw_table(table, raw_table)
            for table, raw_table in tables.items()
        }

    def _key_ranges(self, table: str, partition_key: str) -> list[KeyRange]:
        """Split a table into at most ``connections`` key ranges of similar row count, even if the keys are skewed.

        With equal-width ranges, a few outlier keys would put nearly all rows in one task. Instead, count rows in
        the database, bisect oversized ranges and merge adjacent subranges.
        """
        column = _quote_identifier(partition_key)
        with self._transaction() as statement:

            def fetch_range(predicate: str) -> KeyRange:
                query = f"SELECT COUNT(*), MIN({column}), MAX({column}) FROM {table} WHERE {predicate}"
                return KeyRange(*_fetch_integer_row(statement, query))

            full_range = fetch_range(f"{column} IS NOT NULL")
            target_rows = max(full_range.rows / self.connections, self.batch_size)

            def split_range(key_range: KeyRange) -> Iterator[KeyRange]:
                if key_range.rows <= target_rows / 2 or key_range.low == key_range.high:
                    yield key_range
                    return
                midpoint = (key_range.low + key_range.high) // 2
                yield from split_range(
                    fetch_range(f"{column} BETWEEN {key_range.low} AND {midpoint}")
                )
                yield from split_range(
                    fetch_range(f"{column} BETWEEN {midpoint + 1} AND {key_range.high}")
                )

            ranges: list[KeyRange] = []
            for subrange in split_range(full_range):
                if ranges and ranges[-1].rows < target_rows:
                    ranges[-1] = KeyRange(
                        ranges[-1].rows + subrange.rows, ranges[-1].low, subrange.high
                    )
                else:
                    ranges.append(subrange)
        return ranges

    @contextmanager
    def _loading_table(self, table: str, df: DataFrame) -> Iterator[str]:
        staging_table = f"{table}_{uuid4().hex[:12]}"
        self.create_if_absent(staging_table, df.schema)
        try:
            self.append_rows(staging_table, df)
            yield staging_table
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def default_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database, falling back to a temporary in-memory Derby database in local mode."""
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"{IN_MEMORY_URL_PREFIX}tierhouse_{uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
