"""Decode exports of the document store's three collections and select the latest document versions.

A decoded collection has the columns ``doc_id``, ``load_no`` and ``arrival``, followed by the document's own
fields. ``arrival`` is the tiebreaker for versions with the same ``update_time``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from tierhouse.functions.json_values import (
    as_decimal,
    as_export_time,
    as_integer,
    variant_to_array,
    variant_to_map,
    as_object_id,
    as_string,
    get_variant_field,
)
from tierhouse.operators.parsing import with_parsed_json
from tierhouse.operators.schemaless import unknown_array_members
from tierhouse.operators.versions import latest_per_key
from tierhouse.sources.file_order import number_by_file_position, file_position

Decoder = Callable[[Column], Column]

VERSION_KEY = ("doc_id", "load_no")
VERSION_ORDER = ("update_time", "arrival")


def _decode_fields(value: Column, decoders: Mapping[str, Decoder]) -> list[Column]:
    return [
        decode(get_variant_field(value, key)).alias(key)
        for key, decode in decoders.items()
    ]


def record(**decoders: Decoder) -> Decoder:
    """Build a struct decoder. Fields are decoded independently, so a malformed one does not affect the others."""
    return lambda value: struct(*_decode_fields(value, decoders))


def array_decoder(element_decoder: Decoder) -> Decoder:
    """Build a decoder that applies ``element_decoder`` to each array element."""
    return lambda value: transform(variant_to_array(value), element_decoder)


COLLECTIONS: dict[str, dict[str, Decoder]] = {
    "clients": {
        "name": as_string,
        "phone": as_string,
        "birthday": as_string,
        "email": as_string,
        "login": as_string,
        "address": as_string,
        "update_time": as_export_time,
    },
    "restaurants": {
        "name": as_string,
        "phone": as_string,
        "email": as_string,
        "founding_day": as_string,
        "menu": array_decoder(
            record(
                _id=as_object_id,
                name=as_string,
                price=as_decimal,
                dish_category=as_string,
            )
        ),
        "update_time": as_export_time,
    },
    "orders": {
        "restaurant": record(id=as_object_id),
        "order_date": as_export_time,
        "client": record(id=as_object_id),
        "ordered_dish": array_decoder(
            record(
                id=as_object_id, name=as_string, price=as_decimal, quantity=as_integer
            )
        ),
        "payed_by_bonuses": as_decimal,
        "cost": as_decimal,
        "payment": as_decimal,
        "bonus_for_visit": as_decimal,
        "statuses": array_decoder(
            record(status=as_string, time=as_string, order_date=as_string)
        ),
        "final_status": as_string,
        "update_time": as_export_time,
    },
}

# Collections stored in ``doc_exports``. Orders arrive raw in ``order_exports`` or decoded in ``order_docs``.
EXPORTED_COLLECTIONS = ("clients", "restaurants")


def read_export_files(
    spark: SparkSession,
    path: str,
    collection: str,
    load_no: int,
    *,
    arrays: bool = False,
) -> DataFrame:
    """Read a collection's export files as ``doc_exports`` rows, numbered in file order with gaps.

    Files are JSON Lines, or one JSON array each if ``arrays`` is set. JSON Lines files are splittable, while an
    array is read by a single task, so prefer JSON Lines for large exports.
    """
    raw_df = spark.read.text(path, wholetext=arrays)
    document = (
        explode(from_json("value", "array<string>", {"mode": "FAILFAST"}))
        if arrays
        else col("value")
    )
    lines = raw_df.select("_metadata", document.alias("doc")).select(
        "doc", file_position()
    )
    return number_by_file_position(lines, raw_df.inputFiles(), "line_no").select(
        "line_no",
        lit(load_no).alias("load_no"),
        lit(collection).alias("collection_name"),
        "doc",
    )


def parse_lines(exports: DataFrame) -> DataFrame:
    """Add the parsed ``body`` and ``doc_id`` columns. A line is valid if its ``doc_id`` is not null."""
    return with_parsed_json(exports, "body", "doc").withColumn(
        "doc_id", as_object_id(get_variant_field("body", "_id"))
    )


def get_valid_lines(exports: DataFrame) -> DataFrame:
    """Return the parsed lines that are well-formed JSON objects with an object ID."""
    return parse_lines(exports).where(col("doc_id").isNotNull())


def _parse_error_reason() -> Column:
    return when(col("body").isNull(), "not complete JSON").when(
        col("doc_id").isNull(), "no object id"
    )


def get_malformed_lines(
    exports: DataFrame, collections: Collection[str] = EXPORTED_COLLECTIONS
) -> DataFrame:
    """Return the lines of ``collections`` that have invalid JSON or no object ID, with a ``reason`` column."""
    lines = parse_lines(exports.where(col("collection_name").isin(*collections)))
    return lines.where(col("doc_id").isNull()).select(
        *exports.columns, _parse_error_reason().alias("reason")
    )


@cache
def _line_columns(collection: str | None) -> list[Column]:
    decoders = (
        COLLECTIONS[collection] if collection else {"update_time": as_export_time}
    )
    needs_raw_doc = isnull("doc_id") | (
        size(unknown_array_members(variant_to_map(col("body")), decoders)) > 0
    )
    raw_doc = when(needs_raw_doc, col("doc")) if collection else col("doc")
    return [
        *_decode_fields(col("body"), decoders),
        _parse_error_reason().alias("reason"),
        raw_doc.alias("doc"),
    ]


def decode_lines(
    exports: DataFrame, collection: str, declared: bool = True
) -> DataFrame:
    """Decode all lines of a collection in a single pass, setting ``reason`` on malformed ones.

    The raw text is retained in ``doc`` only when needed downstream: the line is malformed, it contains an
    undeclared array, or the collection has no ``declared`` schema.
    """
    lines = parse_lines(exports.where(col("collection_name") == collection))
    columns = _line_columns(collection if declared else None)
    return lines.select("doc_id", "load_no", col("line_no").alias("arrival"), *columns)


def decode_collection(exports: DataFrame, collection: str) -> DataFrame:
    """Decode a collection's valid lines, unwrapping Extended JSON IDs and dates into plain values."""
    return (
        decode_lines(exports, collection)
        .where(col("doc_id").isNotNull())
        .drop("reason", "doc")
    )


def get_exports_by_collection(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the undecoded exports in ``sources``, keyed by collection, with the columns of ``doc_exports``."""
    exports = (
        dict.fromkeys(EXPORTED_COLLECTIONS, sources["doc_exports"])
        if "doc_exports" in sources
        else {}
    )
    if "order_exports" in sources:
        exports["orders"] = sources["order_exports"].withColumn(
            "collection_name", lit("orders")
        )
    return {
        name: lines.where(col("collection_name") == name)
        for name, lines in exports.items()
    }


def order_docs_from_exports(exports: DataFrame) -> DataFrame:
    """Convert exported order lines to ``order_docs`` rows, keeping the latest version per order and load."""
    versions = latest_per_key(
        decode_collection(exports, "orders"), ["doc_id", "load_no"], VERSION_ORDER
    )
    return versions.drop("arrival").withColumnRenamed("doc_id", "order_id")


def repaired_statuses() -> Column:
    """Return an order's ``statuses``, filling each missing ``time`` from the entry's misnamed ``order_date`` field."""
    return transform(
        "statuses",
        lambda entry: struct(
            entry["status"].alias("status"),
            coalesce(entry["time"], entry["order_date"]).alias("time"),
        ),
    )


def order_docs_to_collection(order_docs: DataFrame) -> DataFrame:
    """Convert ``order_docs`` to the decoded collection schema."""
    return order_docs.withColumn("statuses", repaired_statuses()).select(
        col("order_id").alias("doc_id"),
        "load_no",
        col("load_no").cast("bigint").alias("arrival"),
        *COLLECTIONS["orders"],
    )


def decode_all_collections(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Decode the collections in ``order_docs`` and ``doc_exports``, where present, keyed by collection name."""
    collections = {}
    if "order_docs" in sources:
        collections["orders"] = order_docs_to_collection(sources["order_docs"])
    if "doc_exports" in sources:
        collections |= {
            name: decode_collection(sources["doc_exports"], name)
            for name in EXPORTED_COLLECTIONS
        }
    return collections


def current_documents(collection_df: DataFrame) -> DataFrame:
    """Return the latest version of each document in a decoded collection."""
    return latest_per_key(collection_df, ["doc_id"], VERSION_ORDER)


def current_orders(order_docs: DataFrame) -> DataFrame:
    """Return the latest version of each order, with the columns of ``order_docs``."""
    return latest_per_key(order_docs, ["order_id"], ["update_time", "load_no"])
