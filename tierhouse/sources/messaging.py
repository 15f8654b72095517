"""Keys, column types and column constraints for the messaging service's three source files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierhouse.operators.checks import VALID_TIMESTAMP, ColumnBound, max_length
from tierhouse.operators.frames import conform_to_schema
from tierhouse.operators.versions import deduplicate_by_id
from tierhouse.sources.schemas import get_raw_schema


@dataclass(frozen=True)
class ChatFile:
    """Specification of a messaging source file. For duplicate IDs, the last line takes precedence."""

    table: str
    key: str
    time_columns: Mapping[str, DataType]
    max_lengths: Mapping[str, int]

    def bounds(self) -> dict[str, ColumnBound]:
        """Return the length and timestamp constraints, keyed by column name."""
        length_bounds = {
            name: max_length(length) for name, length in self.max_lengths.items()
        }
        return length_bounds | dict.fromkeys(self.time_columns, VALID_TIMESTAMP)

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types. Unparseable values become null."""
        fields = [
            StructField(field.name, self.time_columns.get(field.name, field.dataType))
            for field in get_raw_schema(self.table)
        ]
        return conform_to_schema(df, StructType(fields))

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each ID, cast to the declared types."""
        return deduplicate_by_id(self.typed(df), self.key, "line_no")


PEOPLE = ChatFile(
    "chat_people",
    key="id",
    time_columns={
        "registration_date": TimestampNTZType(),
        "date_of_birthday": DateType(),
    },
    max_lengths={"name": 255, "country": 255, "phone": 20, "e_mail": 255},
)
GROUPS = ChatFile(
    "chat_groups",
    key="id",
    time_columns={"created_date": TimestampNTZType()},
    max_lengths={"group_name": 255},
)
MESSAGES = ChatFile(
    "chat_messages",
    key="msg_id",
    time_columns={"msg_time": TimestampNTZType()},
    max_lengths={"text_message": 255},
)
CHAT_FILES = (PEOPLE, GROUPS, MESSAGES)


def get_group_messages(df: DataFrame) -> DataFrame:
    """Return the messages that have an ID, a group and a valid timestamp, without deduplicating."""
    group_messages = MESSAGES.typed(df).dropna(
        subset=["msg_id", "msg_group_id", "msg_time"]
    )
    return group_messages.select(
        col("msg_group_id").alias("group_id"), "msg_id", "msg_time", "msg_from"
    )
