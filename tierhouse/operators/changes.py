"""Change data capture (CDC) for sources that only provide full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tierhouse.functions.columns import differs
from tierhouse.functions.json_values import row_image


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Find rows inserted or updated between two snapshots, each of which must have one row per ``key``.

    Returns the key, ``change_kind`` ('insert' or 'update'), ``changed_fields`` and the new ``row_image``
    as JSON. Like an audit trigger on inserts and updates, it does not report deletes.
    """
    value_cols = [name for name in after.columns if name != key]
    joined = after.join(
        before.select(key, struct(*value_cols).alias("_before")), key, "left"
    )
    is_new = col("_before").isNull()
    num_changed = sum(
        differs(name, col("_before")[name]).cast("int") for name in value_cols
    )
    return joined.where(is_new | (num_changed > 0)).select(
        key,
        when(is_new, "insert").otherwise("update").alias("change_kind"),
        when(is_new, 0).otherwise(num_changed).alias("changed_fields"),
        row_image(key, *value_cols).alias("row_image"),
    )
