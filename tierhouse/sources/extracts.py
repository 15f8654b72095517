"""Read raw source tables from a landing folder and derive the current state of each business entity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.frames import conform_to_schema
from tierhouse.operators.versions import get_latest_snapshot
from tierhouse.sources.deliveries import (
    snapshot_couriers,
    snapshot_deliveries,
    valid_deliveries,
)
from tierhouse.sources.documents import (
    current_documents,
    current_orders,
    decode_collection,
)
from tierhouse.sources.messaging import GROUPS, MESSAGES, PEOPLE
from tierhouse.sources.schemas import RAW_TABLES, get_raw_schema

# Raw DataFrames keyed by table name.
Sources = Mapping[str, DataFrame]


def read_raw(
    spark: SparkSession,
    table: str,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a raw Parquet table with its declared schema.

    ``column_mapping`` maps declared column names to those in the files. If set, the files must contain every column.
    """
    if column_mapping:
        renamed_df = spark.read.parquet(path).withColumnsRenamed(
            {old: new for new, old in column_mapping.items()}
        )
        return conform_to_schema(renamed_df, get_raw_schema(table))
    return spark.read.schema(RAW_TABLES[table]).parquet(path)


def open_sources(
    spark: SparkSession, sources: Mapping[str, str | DataFrame]
) -> Sources:
    """Read sources given as paths. DataFrames from any reader are passed through unchanged."""
    return {
        table: read_raw(spark, table, source) if isinstance(source, str) else source
        for table, source in sources.items()
    }


@dataclass(frozen=True)
class Extracts:
    """Reader for a landing folder that stores each raw table as a file or folder named ``<table>.parquet``.

    If ``last_load`` is set, tables with a ``load_no`` column are read as of that load, inclusive.
    ``file_names`` overrides the file name per table, and ``log_columns`` maps the change log's declared column
    names to those in the files.
    """

    spark: SparkSession
    folder: str
    last_load: int | None = None
    file_names: Mapping[str, str] = field(default_factory=dict)
    log_columns: Mapping[str, str] = field(default_factory=dict)

    def location(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{self.file_names.get(table, f'{table}.parquet')}"

    def table(self, table: str) -> DataFrame:
        """Read a raw table, up to ``last_load`` where applicable."""
        df = read_raw(
            self.spark,
            table,
            self.location(table),
            self.log_columns if table == "change_log" else None,
        )
        if self.last_load is not None and "load_no" in df.columns:
            return df.where(df["load_no"] <= self.last_load)
        return df

    def tables(self, *tables: str) -> Sources:
        """Read multiple raw tables, keyed by name."""
        return {table: self.table(table) for table in tables}

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read a raw table as a file stream. ``options`` such as ``maxBytesPerTrigger`` limit the micro-batch size."""
        # The file source rejects a plain path to a single file, but accepts a glob that matches one. A glob
        # may also match nothing, so the schema is taken from the batch reader, which fails on a missing table.
        path_glob = f"{self.folder}/{{{table}.parquet}}"
        return (
            self.spark.readStream.schema(self.table(table).schema)
            .options(**options)
            .parquet(path_glob)
        )

    def orders(self) -> DataFrame:
        """Return the latest version of each order."""
        return current_orders(self.table("order_docs"))

    def documents(self, collection: str) -> DataFrame:
        """Return the latest valid version of each client or restaurant."""
        return current_documents(
            decode_collection(self.table("doc_exports"), collection)
        )

    def deliveries(self) -> DataFrame:
        """Return the valid deliveries in the latest snapshot."""
        return valid_deliveries(
            snapshot_deliveries(get_latest_snapshot(self.table("api_delivery")))
        )

    def couriers(self) -> DataFrame:
        """Return the couriers in the latest snapshot."""
        return snapshot_couriers(get_latest_snapshot(self.table("api_deliveryman")))

    def people(self) -> DataFrame:
        """Return the latest record for each person."""
        return PEOPLE.current(self.table(PEOPLE.table))

    def groups(self) -> DataFrame:
        """Return the latest record for each group."""
        return GROUPS.current(self.table(GROUPS.table))

    def messages(self) -> DataFrame:
        """Return the latest record for each message."""
        return MESSAGES.current(self.table(MESSAGES.table))
