"""Read and write bucketed Parquet folders, allowing joins and aggregations on the bucket key without a shuffle.

Spark supports bucketing only for catalog tables, so a folder is temporarily registered as a uniquely named
external table while it is written or opened. Dropping an external table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tierhouse.storage.files import Folder


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows into ``number`` buckets by ``column``."""

    number: int
    column: str

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write a new bucketed folder. Input partitioned to match the buckets produces one file per bucket."""
        bucketed_writer = writer.bucketBy(self.number, self.column)
        with _temporary_table(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=Folder(spark, path).qualified()
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with this bucket spec."""
        location = (
            Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        layout_ddl = f"CLUSTERED BY (`{self.column}`) INTO {self.number} BUCKETS LOCATION '{location}'"
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {layout_ddl}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tierhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
