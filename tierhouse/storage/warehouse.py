"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder is not atomic, and Spark cannot overwrite a folder that the same job reads. So
every write goes to a new folder, and a small versioned JSON catalog maps each table to its folders.
A job writes through a :class:`Transaction`, whose tables, watermarks and ledger entries become visible only when
the next catalog version is committed. A job that fails before the commit has no effect and is safe to retry.

A warehouse supports a single writer and any number of concurrent readers. It never deletes files;
:meth:`Warehouse.unused_folders` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.storage.buckets import BucketSpec
from tierhouse.storage.files import Folder

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "table_part"

# A folder is only read after its write completes, so no _SUCCESS marker is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Snappy cannot compress hexadecimal keys at all, whereas zstd halves their size.
TABLE_COMPRESSION = "zstd"

# Called with the event ("writing" or "written") and the table name.
WriteListener = Callable[[str, str], None]


def log_write(event: str, table: str) -> None:
    """Log a write event. This is the default write listener."""
    logger.info("%s %s", event, table)


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class Snapshot:
    """A view of the warehouse at one catalog version. Tables have numbered partitions, such as batches or months."""

    def __init__(
        self, spark: SparkSession, folder: Folder, catalog: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self._folder = folder

    def tables(self, prefix: str = "") -> list[str]:
        """Return the sorted table names, optionally filtered by ``prefix``."""
        return [
            table
            for table in sorted(self.catalog["tables"])
            if table.startswith(prefix)
        ]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self.catalog["tables"]

    def parts(self, table: str) -> list[int]:
        """Return a table's partition IDs in ascending order, or an empty list if the table does not exist."""
        return sorted(map(int, self._entry(table)["parts"])) if self.has(table) else []

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        entry = self._entry(table)
        partition_ids = self.parts(table) if partitions is None else partitions
        paths = [
            self._folder / entry["parts"][str(partition_id)]
            for partition_id in partition_ids
        ]
        schema = StructType.fromJson(entry["schema"])
        if paths and "buckets" in entry:
            return BucketSpec(*entry["buckets"]).read(self.spark, paths[0], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def state(self, section: str) -> dict[str, Any]:
        """Return a small section of JSON metadata. Changes made in a transaction are committed with it."""
        return self.catalog["state"].setdefault(section, {})

    def _entry(self, table: str) -> dict[str, Any]:
        if not self.has(table):
            raise MissingTableError(f"{self._folder.path} has no table {table}")
        return self.catalog["tables"][table]


class Transaction(Snapshot):
    """Uncommitted changes. Reads see the transaction's own writes, and threads may write to different tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        catalog: dict[str, Any],
        listener: WriteListener,
    ) -> None:
        super().__init__(spark, folder, catalog)
        self._listener = listener
        self._published = {
            folder
            for entry in catalog["tables"].values()
            for folder in entry["parts"].values()
        }

    def written_parts(self, table: str) -> list[int]:
        """Return the IDs of the table's partitions written by this transaction."""
        return [
            part
            for part in self.parts(table)
            if self._entry(table)["parts"][str(part)] not in self._published
        ]

    def replace(
        self,
        table: str,
        df: DataFrame,
        part: int = 0,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Readers use the bucketing given by ``buckets`` until the table is next modified.
        """
        folder = self._write(table, df, buckets=buckets)
        layout = {"buckets": list(buckets)} if buckets else {}
        self.catalog["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "parts": {str(part): folder},
            **layout,
        }

    def append(self, table: str, df: DataFrame, part: int) -> None:
        """Append ``df`` as a new partition, creating the table or adding columns as needed."""
        if part in self.parts(table):
            raise ValueError(f"{table} already has a part {part}")
        self.replace_parts(table, df, part)

    def replace_parts(
        self, table: str, df: DataFrame, part: int, absorbing: Iterable[int] = ()
    ) -> None:
        """Write ``df`` as partition ``part``, replacing the partitions in ``absorbing`` and keeping all others."""
        schema = self._widened_schema(table, df.schema)
        replaced_ids = set(map(str, absorbing))
        existing = self._entry(table)["parts"] if self.has(table) else {}
        partitions = {
            partition_id: folder
            for partition_id, folder in existing.items()
            if partition_id not in replaced_ids
        }
        partitions[str(part)] = self._write(table, df)
        self.catalog["tables"][table] = {
            "schema": schema.jsonValue(),
            "parts": partitions,
        }

    def replace_split(
        self,
        table: str,
        df: DataFrame,
        part: Column,
        only: Collection[int] | None = None,
    ) -> None:
        """Write ``df`` in one pass, partitioned by the non-null integer expression ``part``.

        Overwrites the whole table, or just the partitions in ``only``. In the latter case most rows were read
        from those same partitions, so the rebalance shuffle is skipped.
        """
        existing = {} if only is None else self._entry(table)["parts"]
        unchanged = {
            partition_id: folder
            for partition_id, folder in existing.items()
            if int(partition_id) not in only
        }
        output_df = df.withColumn(PARTITION_COLUMN, part)
        folder = self._write(
            table,
            (
                output_df.hint("rebalance", PARTITION_COLUMN)
                if only is None
                else output_df
            ),
            PARTITION_COLUMN,
        )
        prefix = f"{PARTITION_COLUMN}="
        partition_dirs = [
            name for name in self._folder.children(folder) if name.startswith(prefix)
        ]
        new_partitions = {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }
        self.catalog["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "parts": unchanged | new_partitions,
        }

    def rename(self, table: str, new_name: str, without: Collection[str] = ()) -> None:
        """Rename a table, replacing ``new_name`` and dropping the columns in ``without``. Only metadata changes."""
        entry = self._entry(table)
        schema = StructType(
            [
                field
                for field in StructType.fromJson(entry["schema"])
                if field.name not in without
            ]
        )
        self.drop(table)
        self.catalog["tables"][new_name] = {
            "schema": schema.jsonValue(),
            "parts": entry["parts"],
        }

    def drop(self, table: str) -> None:
        """Drop a table from the catalog if it exists. Its files are retained for readers of older snapshots."""
        self.catalog["tables"].pop(table, None)

    def _write(
        self,
        table: str,
        df: DataFrame,
        *partition_by: str,
        buckets: BucketSpec | None = None,
    ) -> str:
        sanitized_name = re.sub(r"[^A-Za-z0-9]+", "_", table)[:80]
        folder = f"data/table_{sanitized_name}_{uuid4().hex}"
        self._listener("writing", table)
        writer = df.write.options(**WRITE_OPTIONS, compression=TABLE_COMPRESSION)
        if buckets:
            buckets.write(self.spark, writer, self._folder / folder)
        else:
            writer.parquet(
                self._folder / folder, partitionBy=list(partition_by) or None
            )
        self._listener("written", table)
        return folder

    def _widened_schema(self, table: str, incoming_schema: StructType) -> StructType:
        if not self.has(table):
            return incoming_schema
        schema = StructType.fromJson(self._entry(table)["schema"])
        for field in incoming_schema:
            if field.name not in schema.names:
                schema.add(field)
            elif (
                schema[field.name].dataType.simpleString()
                != field.dataType.simpleString()
            ):
                raise TypeError(
                    f"{table}.{field.name} is stored as {schema[field.name].dataType.simpleString()}"
                )
        return schema


class Warehouse:
    """A versioned collection of tables under one root folder."""

    def __init__(
        self, spark: SparkSession, path: str, listener: WriteListener = log_write
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._listener = listener

    def version(self) -> int:
        """Return the latest catalog version, using exponential search to avoid listing a long history."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_catalog_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at ``version``, which defaults to the latest."""
        return Snapshot(
            self.spark,
            self.folder,
            self._catalog(self.version() if version is None else version),
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction, and commit it if the block succeeds and made changes."""
        version = self.version()
        base_catalog = self._catalog(version)
        txn = Transaction(
            self.spark, self.folder, deepcopy(base_catalog), self._listener
        )
        yield txn
        state = {
            section: values
            for section, values in txn.catalog["state"].items()
            if values
        }
        new_catalog = {"tables": txn.catalog["tables"], "state": state}
        if new_catalog != base_catalog:
            self.folder.create_text(
                _catalog_path(version + 1), json.dumps(new_catalog, sort_keys=True)
            )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` catalogs. Do not call during a load."""
        latest_version = self.version()
        referenced = {
            folder.split("/")[1]
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
            for entry in self._catalog(version)["tables"].values()
            for folder in entry["parts"].values()
        }
        return [
            self.folder / f"data/{name}"
            for name in self.folder.children("data")
            if name not in referenced
        ]

    def _catalog(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self.folder.read_text(_catalog_path(version)))
            if version
            else {"tables": {}, "state": {}}
        )


def _catalog_path(version: int) -> str:
    return f"catalog/{version:010d}.json"
