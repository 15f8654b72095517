"""Strict JSON parsing and lossless JSON serialization.

``from_json`` coerces between types, accepts truncated lines and cannot distinguish a missing key from a null.
Parsing therefore uses Spark's variant type. Each accessor returns null on a type mismatch, without affecting
the other fields of the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    schema_of_variant,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tierhouse.functions.columns import ColumnOrName
from tierhouse.functions.pay import MONEY_TYPE
from tierhouse.functions.times import from_epoch_millis, parse_timestamp

# Variant type names and the JSON types they map to.
NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")
JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}
JSON_KINDS |= dict.fromkeys(NUMBER_TYPES, "number")

ROW_IMAGE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER_PATTERN = r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?"

# Prefix that marks a string as a quoted number. Unicode reserves its first character for internal use.
NUMBER_MARKER = "\ufdd0number:"
# Numbers with a larger absolute exponent keep their original notation, which is just as exact and bounds memory use.
MAX_EXPONENT = 10_000


def get_variant_field(value: ColumnOrName, *keys: str) -> Column:
    """Return the variant at a path of object keys, or SQL null if any key is missing."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    json_types = create_map(
        *[lit(text) for entry in JSON_KINDS.items() for text in entry]
    )
    type_name = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    return coalesce(try_element_at(json_types, type_name), lit("null"))


def _is_number(type_name: Column) -> Column:
    return substring_index(type_name, "(", 1).isin(*NUMBER_TYPES)


def as_string(value: Column) -> Column:
    """Extract a JSON string, decoding its escape sequences."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, data_type: DataType | str = "int") -> Column:
    """Cast a JSON integer literal to ``data_type``, returning null on overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_decimal(value: Column, data_type: DataType | str = MONEY_TYPE) -> Column:
    """Cast a JSON number to ``data_type``, rounding half away from zero and returning null on overflow."""
    return when(_is_number(schema_of_variant(value)), value.try_cast(data_type))


def variant_to_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def variant_to_map(value: Column) -> Column:
    """Cast a JSON object to a map from keys to variants."""
    return value.try_cast("map<string,variant>")


def _try_cast_exact_decimal(value: Column, data_type: DecimalType) -> Column:
    """Cast a JSON number to a decimal type, returning null unless the cast is lossless.

    A variant reports a decimal's scale without trailing zeros, and stores a number with an exponent as a double.
    """
    type_name = schema_of_variant(value)
    decimal_value = value.try_cast(data_type)
    scale = substring_index(substring_index(type_name, ")", 1), ",", -1).try_cast("int")
    is_lossless = (
        when(type_name.startswith("DECIMAL"), scale <= data_type.scale)
        .when(
            type_name == "DOUBLE",
            decimal_value.cast("double") == value.try_cast("double"),
        )
        .otherwise(type_name == "BIGINT")
    )
    return when(is_lossless, decimal_value)


def try_cast_exact(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null unless it fits without type coercion or rounding."""
    if isinstance(data_type, StringType):
        return as_string(value)
    if isinstance(data_type, IntegralType):
        return as_integer(value, data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(as_string(value))
    if isinstance(data_type, DecimalType):
        return _try_cast_exact_decimal(value, data_type)
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def as_object_id(value: Column) -> Column:
    """Extract the id from a MongoDB Extended JSON ``{"$oid": "..."}`` object."""
    return as_string(get_variant_field(value, "$oid"))


def as_export_time(value: Column) -> Column:
    """The instant inside an exported ``{"$date": {"$numberLong": "<epoch milliseconds>"}}`` wrapper."""
    millis = regexp_extract(
        as_string(get_variant_field(value, "$date", "$numberLong")), r"^-?\d+\z", 0
    )
    return from_epoch_millis(millis.try_cast("bigint"))


def quote_json_numbers(text: ColumnOrName) -> Column:
    """Quote each number in valid JSON text and prefix it with ``NUMBER_MARKER``, so parsing loses no precision."""
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN})*+)([\d-][\d.eE+-]*+)'
    )
    return regexp_replace(text, next_number_pattern, f'$1"{NUMBER_MARKER}$2"')


def to_plain_decimal_string(number: Column) -> Column:
    """Format a JSON number literal at full precision, with no exponent and no trailing fractional zeros."""

    def expand(parts: Column) -> Column:
        digits = concat(parts[1], parts[2])
        point_pos = length(parts[1]) + zeroifnull(parts[3].try_cast("int"))
        zero = lit("0")
        padded = concat(
            repeat(zero, 1 - point_pos),
            digits,
            repeat(zero, point_pos - length(digits)),
        )
        with_point = overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, lit(0))
        trimmed = regexp_replace(with_point, r"^0+(?=\d)|\.0*+$|(?<=[1-9])0++$", "")
        normalized = regexp_replace(concat(parts[0], trimmed), "^-0$", "0")
        return when(
            F.abs(parts[3].try_cast("double")) > MAX_EXPONENT, number
        ).otherwise(normalized)

    # Bind the parts to a lambda argument so that they are evaluated once instead of at every reference.
    result = transform(
        array(split(regexp_replace(number, JSON_NUMBER_PATTERN, "$1 $2 $3 $4"), " ")),
        expand,
    )[0]
    # Fast path: most numbers have no exponent and only need trailing fractional zeros stripped.
    is_plain = number.rlike(r"^(?:0|-?[1-9]\d*+)(?:\.\d++)?\z")
    return when(
        is_plain, regexp_extract(number, r"^-?\d++(?:\.\d*[1-9])?", 0)
    ).otherwise(result)


def exact_text(text: Column) -> Column:
    """Restore the numbers in a string value extracted from :func:`quote_json_numbers` output.

    A top-level number is formatted as a plain decimal. Nested numbers keep their original notation.
    """
    return (
        when(
            text.startswith(NUMBER_MARKER),
            to_plain_decimal_string(substring_index(text, NUMBER_MARKER, -1)),
        )
        .when(
            text.contains(NUMBER_MARKER),
            regexp_replace(text, f'"{NUMBER_MARKER}([^"]*)"', "$1"),
        )
        .otherwise(text)
    )


def row_image(*columns: ColumnOrName) -> Column:
    """Serialize the columns as one JSON object, keeping null fields and microsecond precision."""
    return to_json(struct(*columns), ROW_IMAGE_OPTIONS)
