"""Profiling and flattening of JSON documents whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count,
    create_map,
    explode,
    from_json,
    lit,
    map_filter,
    parse_json,
    posexplode_outer,
    regexp_extract,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)

from tierhouse.functions.json_values import (
    JSON_STRING_PATTERN,
    variant_to_array,
    variant_to_map,
    as_string,
    exact_text,
    json_kind,
    quote_json_numbers,
)
from tierhouse.functions.times import from_epoch_millis, time_text
from tierhouse.operators.parsing import evaluate_once

SCALAR_COLUMN = "value"

_FIRST_MEMBER_PREFIX_PATTERN = rf'^(?:\{{\s*(?!"\$date"){JSON_STRING_PATTERN}\s*:\s*)*+'
_DATE_WRAPPER_PATTERN = (
    r'\{\s*"\$date"\s*:\s*\{\s*"\$numberLong"\s*:\s*"-?\d+"\s*\}\s*\}'
)
# Captures an object's first leaf value: a date wrapper, string or boolean. Numbers have already been quoted.
FIRST_VALUE_PATTERN = rf"{_FIRST_MEMBER_PREFIX_PATTERN}({_DATE_WRAPPER_PATTERN}|{JSON_STRING_PATTERN}|true|false)"
# Matches the start of a JSON string whose decoded value begins with "{" or "[".
_BRACKET_STRING_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'


def _element_members(element: Column) -> Column:
    return coalesce(variant_to_map(element), create_map(lit(SCALAR_COLUMN), element))


def profile_child_columns(documents: DataFrame) -> DataFrame:
    """Count the keys and JSON types across the elements of all top-level arrays.

    ``documents`` must have ``collection_name``, ``load_no`` and the parsed ``body``. A column that has
    multiple types, or first appears in a later load, indicates schema drift.
    """
    metadata_cols = ["collection_name", "load_no"]
    fields = documents.select(
        *metadata_cols,
        explode(variant_to_map(col("body"))).alias("array_field", "field"),
    )
    elements = fields.select(
        *metadata_cols,
        "array_field",
        explode(variant_to_array(col("field"))).alias("element"),
    )
    cells = elements.select(
        *metadata_cols,
        "array_field",
        explode(_element_members(col("element"))).alias("column_name", "cell"),
    )
    return cells.groupBy(
        "collection_name",
        "array_field",
        "column_name",
        json_kind(col("cell")).alias("json_type"),
    ).agg(count("*").alias("elements"), F.min("load_no").alias("first_load"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so that it is evaluated only once."""
    return transform(array(value), lambda x: func(x))[0]


def _is_json_container(bracket: str, raw_text: Column, variant: Column) -> Column:
    """Check that a value is an object or array, as selected by ``bracket``, and not a string that looks like one."""
    return raw_text.startswith(bracket) & as_string(variant).isNull()


def _scalar_to_string(token: Column) -> Column:
    """Convert a token captured by ``FIRST_VALUE_PATTERN`` to a string."""
    timestamp = _bind_once(
        regexp_extract(token, r"-?\d+", 0).try_cast("bigint"), from_epoch_millis
    )
    return (
        when(
            token.startswith("{"),
            _bind_once(timestamp, lambda ts: time_text(ts, digits=3)),
        )
        .when(token.contains("\\"), try_parse_json(token).try_cast("string"))
        .when(token != "", btrim(token, lit('"')))
    )


@cache
def _members_to_cells(array_ref_col: str | None) -> Column:
    """Convert the ``written`` map's values to cell strings, replacing arrays with ``array_ref_col`` or null."""

    def to_cell(key: Column, raw_text: Column) -> Column:
        variant = try_element_at("members", key)
        first_value = _bind_once(
            regexp_extract(raw_text, FIRST_VALUE_PATTERN, 1), _scalar_to_string
        )
        return (
            when(
                _is_json_container("[", raw_text, variant),
                col(array_ref_col) if array_ref_col else lit(None),
            )
            .when(
                _is_json_container("{", raw_text, variant),
                _bind_once(first_value, exact_text),
            )
            .otherwise(exact_text(raw_text))
        )

    return transform_values("written", to_cell)


def _extract_raw_members(documents: DataFrame) -> DataFrame:
    """Extract the raw text of each document member into the ``written`` map, with strings decoded.

    A value's type can be inferred from its text unless it is a string that begins with a bracket. Variants are
    expensive, so the ``members`` variant map is populated only for documents with such a string and is otherwise null.
    """
    quoted_docs = documents.select(
        "doc_id", "load_no", quote_json_numbers("doc").alias("doc")
    )
    members = when(
        col("doc").rlike(_BRACKET_STRING_PATTERN), variant_to_map(parse_json("doc"))
    )
    return evaluate_once(quoted_docs, "members", members).withColumn(
        "written", from_json("doc", "map<string,string>")
    )


def parent_records(documents: DataFrame) -> DataFrame:
    """Flatten the JSON object ``doc`` into the string map ``cells`` and return ``doc_id, load_no, cells``.

    Arrays are replaced by the document id, which is the join key for their child records.
    """
    return _extract_raw_members(documents).select(
        "doc_id", "load_no", _members_to_cells("doc_id").alias("cells")
    )


def child_records(documents: DataFrame, skipped: Collection[str] = ()) -> DataFrame:
    """Explode the top-level arrays not in ``skipped`` into ``array_field, doc_id, load_no, pos, cells``.

    An empty array yields a placeholder record with a null ``pos``, so that its table is still discovered.
    """

    def is_included_array(key: Column, raw_text: Column) -> Column:
        return ~key.isin(*skipped) & _is_json_container(
            "[", raw_text, try_element_at("members", key)
        )

    def zip_variants_with_text(key: Column, raw_text: Column) -> Column:
        variants = coalesce(
            variant_to_array(try_element_at("members", key)),
            array().cast("array<variant>"),
        )
        return arrays_zip(
            variants.alias("value"), from_json(raw_text, "array<string>").alias("text")
        )

    array_map = transform_values(
        map_filter("written", is_included_array), zip_variants_with_text
    )
    arrays = _extract_raw_members(documents).select(
        "doc_id", "load_no", explode(array_map).alias("array_field", "array")
    )
    elements = arrays.select(
        "array_field",
        "doc_id",
        "load_no",
        posexplode_outer("array").alias("pos", "element"),
    )
    variant = col("element.value")
    text = col("element.text")
    raw_members = when(
        _is_json_container("{", text, variant), from_json(text, "map<string,string>")
    )
    parsed = evaluate_once(elements, "members", _element_members(variant))
    parsed = parsed.withColumn(
        "written", raw_members.otherwise(create_map(lit(SCALAR_COLUMN), text))
    )
    return parsed.select(
        "array_field",
        "doc_id",
        "load_no",
        "pos",
        _members_to_cells(None).alias("cells"),
    )


def unknown_array_members(members: Column, known_fields: Collection[str]) -> Column:
    """Return the array-valued members whose keys are not in ``known_fields``."""
    return map_filter(
        members,
        lambda key, value: ~key.isin(*known_fields)
        & variant_to_array(value).isNotNull(),
    )
