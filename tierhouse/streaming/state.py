"""Stateful tracking of the maximum row per key, for streams with downstream joins or aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_json, lit, lpad, substr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierhouse.functions.json_values import row_image

CORRECTNESS_CHECK_CONF = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
RANK_DIGITS = 16

_conf_lock = Lock()


def track_max_row_changes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Emit ``new`` and ``old`` structs whenever a key's maximum row, by the integer columns ``order_by``, changes.

    ``old`` is the previous maximum row, or null for a new key. A built-in aggregate could only return the new row.
    """

    def update_max_row(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        batch_max, (previous_max,) = max(
            max(pdf["ranked"]) for pdf in pdfs
        ), state.getOption or (None,)
        if previous_max is None or batch_max > previous_max:
            state.update((batch_max,))
            yield pd.DataFrame([(batch_max, previous_max)], columns=["new", "old"])

    # Encode each row as a string that sorts by ``order_by``, so the state function is independent of the schema.
    sort_keys = [
        lpad(F.hex(column.cast("bigint").bitwiseXOR(-(1 << 63))), RANK_DIGITS, "0")
        for column in order_by
    ]
    grouped = df.select(
        *keys, concat(*sort_keys, row_image("*")).alias("ranked")
    ).groupBy(*keys)
    changes_df = grouped.applyInPandasWithState(
        update_max_row,
        "new string, old string",
        "best string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    json_start = lit(RANK_DIGITS * len(order_by) + 1)
    return changes_df.withColumns(
        {
            name: from_json(substr(name, json_start), df.schema)
            for name in changes_df.columns
        }
    )


@contextmanager
def chained_state(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the correctness check so stateful operators can follow :func:`track_max_row_changes`.

    By default, Spark refuses to start such a query because a watermark might drop the first operator's output.
    These streams have no watermark.
    """
    with _conf_lock:
        original_value = spark.conf.get(CORRECTNESS_CHECK_CONF)
        spark.conf.set(CORRECTNESS_CHECK_CONF, "false")
        try:
            yield
        finally:
            spark.conf.set(CORRECTNESS_CHECK_CONF, original_value)
