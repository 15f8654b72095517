"""Convert conversations into one training example per assistant turn.

A turn is formatted as ``<turn>role<says>text</turn>`` plus a newline. Inside roles and texts, these three control
tokens are escaped with a backslash after the ``<``. Strings that already look escaped get another backslash, which
makes escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split_part,
    struct,
    substring,
    transform,
    when,
)

from tierhouse.llm.corpus import salted_join
from tierhouse.operators.numbering import add_row_numbers

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?turn|says)>)"


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, f"<{CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{CONTROL_TOKEN_LOOKAHEAD}", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split_part(turn, lit(TEXT_START), lit(part_num)) for part_num in (1, 2)
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){TURN_START}(.*?){TURN_END}")),
        parse_turn,
    )


def trainable_text() -> Column:
    """Return the unescaped text in the loss span of an :func:`expand_prefix_targets` row."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def expand_prefix_targets(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Build one example per ``target_role`` turn in ``conv_id, turn, role, text``, with all prior turns as context.

    Returns ``conv_id``, ``example`` (the number of turns before the reply), ``part``, the formatted ``text``,
    ``loss_start`` and ``loss_end`` (the half-open code point range of the reply, which is the only trainable text),
    and ``is_complete`` (whether the example covers the whole conversation). An example is one row unless it has more
    than ``turns_per_part`` turns. Longer examples are split into parts, with a loss span only in the last one, so
    that no row or task has to hold an unbounded conversation. Turns and texts are never truncated.

    With ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty loss
    span. Null roles and texts are treated as empty, and rows with a null ``conv_id`` are dropped. Rows with a null
    ``turn`` sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Other
    columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    df = turns.select(
        "conv_id", col("turn").isNull().alias("is_unplaced"), "turn", role, text
    )
    df = df.where(col("conv_id").isNotNull())
    df = add_row_numbers(
        df, ["conv_id", "is_unplaced", "turn"], "number", ties=["role", "text"]
    )
    conv_bounds = df.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )

    is_reply = col("role") == target_role
    is_last = col("number") == col("last")
    escaped = escape(col("text"))
    df = salted_join(df, conv_bounds, ["conv_id"], spread_by="number").select(
        "conv_id",
        (col("number") - col("first")).alias("example"),
        expr(f"(number - first) div {turns_per_part}").alias("part"),
        concat(
            lit(TURN_START),
            escape(col("role")),
            lit(TEXT_START),
            escaped,
            lit(TURN_END),
        ).alias("text"),
        when(is_reply, length(escaped)).otherwise(0).alias("loss_length"),
        (is_reply | is_last & lit(keep_unanswered)).alias("ends_example"),
        is_last.alias("is_complete"),
    )

    end_offset = (
        F.sum(length("text"))
        .over(Window.partitionBy("conv_id", "part").orderBy("example"))
        .cast("int")
    )
    example_end = when(
        col("ends_example"), struct("example", "reached", "loss_length", "is_complete")
    )
    part_text = concat_ws(
        "", sort_array(collect_list(struct("example", "text")))["text"]
    )
    grouped = df.withColumn("reached", end_offset).groupBy("conv_id", "part")
    parts = grouped.agg(
        part_text.alias("text"), collect_list(example_end).alias("endings")
    )

    loss_end = col("reached") - len(TURN_END)
    final_parts = parts.select("conv_id", "part", "text", inline("endings")).select(
        "conv_id",
        "example",
        "part",
        left("text", "reached").alias("text"),
        (loss_end - col("loss_length")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_complete",
    )
    return final_parts.unionByName(_get_preceding_parts(df, parts))


def _get_preceding_parts(turns: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the full context parts that precede the final part of each multi-part example."""
    preceding_part = explode(sequence(lit(0).cast("bigint"), col("part") - 1)).alias(
        "part"
    )
    multipart_examples = turns.where(col("ends_example") & (col("part") > 0))
    part_keys = multipart_examples.select(
        "conv_id", "example", "is_complete", preceding_part
    )
    context = salted_join(
        part_keys, parts.drop("endings"), ["conv_id", "part"], spread_by="example"
    )
    return context.withColumns({"loss_start": lit(0), "loss_end": lit(0)})
