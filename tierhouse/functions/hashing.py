"""Hash keys for the Data Vault."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, replace, sha2

from tierhouse.functions.columns import ColumnOrName, as_column
from tierhouse.functions.times import time_text

# These control how key parts are serialized before hashing. Changing either value changes stored keys.
KEY_SEPARATOR = "\x1f"
NULL_PLACEHOLDER = "None"


def hash_key(*parts: ColumnOrName, separator: str = KEY_SEPARATOR) -> Column:
    """Return the lowercase hex SHA-256 of the key parts, cast to strings and concatenated.

    The separator prevents collisions between keys such as ``(1, 11)`` and ``(11, 1)``. Pass an empty string to
    reproduce keys that were generated without one.
    """
    string_parts = [
        coalesce(as_column(part).cast("string"), lit(NULL_PLACEHOLDER))
        for part in parts
    ]
    return sha2(concat_ws(separator, *string_parts), 256)


def format_key_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a key part, with six fractional digits or none for a whole second."""
    return replace(time_text(timestamp), lit(".000000"))
