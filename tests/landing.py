"""Builders for small test landing directories. All names, phone numbers and messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierhouse.sources.schemas import LOYALTY_TABLES, RAW_TABLES, get_raw_schema

Record = dict[str, Any]


def arrow_table(table: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from records using the raw table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(get_raw_schema(table)))


def raw_frame(
    spark: SparkSession, table: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from records using the raw table's schema. Missing columns are null."""
    return spark.createDataFrame(arrow_table(table, records), get_raw_schema(table))


def write_landing(landing_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all raw tables to a landing directory and return its path. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), landing_dir / f"{table}.parquet"
        )
    return str(landing_dir)


def add_sequence_numbers(
    column: str, records: Iterable[Record], step: int = 1
) -> list[Record]:
    """Return the records with a sequence number in ``column``, starting at 1 and increasing by ``step``."""
    return [
        {column: 1 + index * step, **record} for index, record in enumerate(records)
    ]


def to_export_timestamp(timestamp: datetime) -> Record:
    """Convert a timestamp to the document store's export format."""
    return {
        "$date": {
            "$numberLong": str(
                (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            )
        }
    }


def order(
    order_id: str, cost: str | int | None = 1000, load_no: int = 1, **fields: Any
) -> Record:
    """Build an order version with default values, updated on day ``load_no`` of December 2024."""
    return {
        "order_id": order_id,
        "load_no": load_no,
        "restaurant": {"id": "r1"},
        "client": {"id": "c1"},
        "order_date": datetime(2024, 12, 1),
        "cost": None if cost is None else Decimal(cost),
        "final_status": "CLOSED",
        "update_time": datetime(2024, 12, load_no),
        **fields,
    }


def delivery(
    delivery_id: str | None, order_id: str | None, load_no: int = 1, **fields: Any
) -> Record:
    """Build a delivery record with default values, dated December 2024."""
    return {
        "load_no": load_no,
        "order_id": order_id,
        "order_date_created": "2024-12-04 12:00:00",
        "delivery_id": delivery_id,
        "deliveryman_id": "m1",
        "delivery_address": "Mill Lane, 1",
        "delivery_time": "2024-12-04 12:40:00",
        "rating": 9,
        "tips": Decimal(0),
        **fields,
    }


# Synthetic edge-case strings and deliberately malformed timestamps.
EDGE_CASE_STRINGS = (
    "",
    " padded ",
    "None",
    "O'Neil",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "tab\t",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "Щи да каша",
    "🙂",
    "e\N{COMBINING ACUTE ACCENT}" * 128,
    "x" * 255,
    "Plain",
    "plain",
)
INVALID_TIMESTAMPS = (
    "",
    "None",
    "17.11.2024 09:41",
    "2024-02-30 10:00:00",
    "2024-11-03 24:00:00",
    "2024-12-01 10:00",
    " 2024-12-01",
    "2024-12-01 10:00:00Z",
    "2024-12-01 10:00:00.",
    "2024-12-01 10:00:00.1234567890",
    "2024-12-01\n",
)
TYPE_MISMATCH_VALUES = (
    "NaN",
    "7",
    1.0,
    1.005,
    2**31,
    2**63,
    1e8,
    1e2,
    1e-7,
    True,
    [],
    {},
    "2024-12-01",
)
BOUNDARY_AGES = (-1, 0, 17, 18, 25, 26, 35, 36, 45, 46, 60, 61)
BOUNDARY_TIMESTAMPS = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 10, 31, 23, 30),
    datetime(2024, 11, 30, 23, 30),
    datetime(2024, 12, 5),
    datetime(2024, 12, 20),
    datetime(2024, 12, 31, 23, 30),
)


class EdgeCaseTableGenerator:
    """Generate random raw tables that satisfy only the constraints the source systems guarantee.

    Keys have low cardinality and one hot value, timestamps cluster around boundaries, and any field may be null.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices: Any) -> Any:
        return self.random.choice(choices)

    def maybe(self, value: Any, null_probability: float = 0.08) -> Any:
        return None if self.random.random() < null_probability else value

    def number(self, max_value: int) -> int:
        return 1 if self.random.random() < 0.3 else self.random.randint(-1, max_value)

    def key(self, prefix: str, max_id: int) -> str | None:
        return self.maybe(
            self.pick(
                *[f"{prefix}{self.number(max_id)}"] * 20,
                "",
                f"{prefix.upper()}1",
                "￮",
                "😀",
            )
        )

    def text(self) -> str | None:
        return self.maybe(self.pick(*EDGE_CASE_STRINGS))

    def amount(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.pick(
                    "0.00", "-0.50", "0.01", "100.10", "120.00", "7999.99", "30000.00"
                )
            )
        )

    def time(self) -> datetime:
        offset = timedelta(
            minutes=self.pick(0, 0, 29, 30, 60, 95),
            microseconds=self.pick(0, 0, 0, 1, 1000, -1),
        )
        return self.pick(*BOUNDARY_TIMESTAMPS) + offset

    def update_time(self, load_no: int) -> datetime | None:
        typical = datetime(2024, 12, 10 + load_no) + timedelta(
            days=self.pick(0, 0, -1), milliseconds=self.pick(0, 1, 2)
        )
        return self.maybe(
            self.pick(*[typical] * 8, datetime(2009, 1, 1), datetime(2024, 11, 1))
        )

    def time_text(self) -> str | None:
        timestamp = self.pick(
            *[self.time()] * 15,
            self.pick(datetime(2022, 12, 31, 23, 59), datetime.min, datetime.max),
        )
        variants = (
            str(timestamp),
            timestamp.isoformat(),
            timestamp.isoformat(" ", "microseconds") + "999",
        )
        return self.maybe(
            self.pick(
                *variants * 4, str(timestamp.date()), self.pick(*INVALID_TIMESTAMPS)
            ),
            0.03,
        )

    def some(self, factory: Any, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def loyalty_row(self, table: str, row_id: int | None) -> Record:
        factories = {
            "string": self.text,
            "decimal(10,2)": self.amount,
            "timestamp_ntz": lambda: self.maybe(self.time()),
        }
        key_field, *fields = get_raw_schema(LOYALTY_TABLES[table])
        values = {
            field.name: factories.get(
                field.dataType.simpleString(), lambda: self.maybe(self.number(5))
            )()
            for field in fields
        }
        return {key_field.name: row_id, **values}

    def log_entry(self, snapshots: Mapping[str, list[Record]]) -> Record:
        table = self.pick("category", "client", "client", "dish", "payment")
        row = self.pick(
            self.pick(*snapshots[table]),
            self.loyalty_row(table, self.maybe(self.number(12))),
        )
        payload = {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        if self.random.random() < 0.25:
            payload[self.pick(*payload)] = self.pick(*TYPE_MISMATCH_VALUES)
        table_name = self.pick(*[table] * 20, "Client", "voucher")
        return {
            "table_name": table_name,
            "log_time": self.time(),
            "payload": self.json_text(payload),
        }

    def json_text(self, record: Record) -> str:
        entries = [
            entry
            for entry in {**record, "extra": 1}.items()
            if self.random.random() > 0.03
        ]
        self.random.shuffle(entries)
        text = json.dumps(
            dict(entries),
            default=float,
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, 1),
        )
        return self.pick(
            *[text] * 40,
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"[{text}]",
            "",
            "null",
        )

    def order_version(self, order_id: str, load_no: int) -> Record:
        def make_line_item() -> Record:
            quantity = self.maybe(self.pick(1, 2, 0, -1))
            return {
                "id": self.key("d", 6),
                "name": self.text(),
                "price": self.amount(),
                "quantity": quantity,
            }

        def make_status() -> Record:
            status = self.maybe(self.pick("OPEN", "COOKING", "CLOSED", "closed"))
            return {
                "status": status,
                "time": self.maybe(self.time_text(), 0.3),
                "order_date": self.time_text(),
            }

        return {
            "order_id": order_id,
            "load_no": load_no,
            "restaurant": self.maybe({"id": self.key("r", 6)}),
            "order_date": self.maybe(self.time()),
            "client": self.maybe({"id": self.key("c", 14)}),
            "ordered_dish": self.some(make_line_item, 6),
            **{
                name: self.amount()
                for name in ("payed_by_bonuses", "cost", "payment", "bonus_for_visit")
            },
            "statuses": self.some(make_status, 4),
            "final_status": self.maybe(self.pick("CLOSED", "closed", "OPEN")),
            "update_time": self.update_time(load_no),
        }

    def json_value(self, typical: Any) -> Any:
        nested = {"z": {"y": 1.50, "a": "no"}, "a": 2}
        return self.pick(
            *[typical] * 14,
            None,
            12.5,
            90,
            False,
            [],
            {},
            nested,
            {"on": to_export_timestamp(self.time())},
            [[1]],
        )

    def export_line(self) -> Record:
        collection = self.pick(*["clients", "restaurants"] * 8, "Clients")
        load_no = self.pick(1, 2, 3)
        updated_at = self.update_time(load_no)
        document = {
            "_id": self.json_value({"$oid": self.key(collection[0], 14)}),
            "update_time": self.json_value(
                updated_at and to_export_timestamp(updated_at)
            ),
            **{
                name: self.json_value(self.text())
                for name in ("name", "birthday", "login", "address", "founding_day")
            },
            "phone": self.json_value(
                self.pick("", "n/a", f"+0 ({self.number(40)})", f"0{self.number(40)}")
            ),
            "email": self.json_value(
                self.pick(
                    " ",
                    f" A{self.number(40)}@x.example",
                    f"a{self.number(40)}@x.example",
                )
            ),
        }

        def make_menu_item() -> Any:
            price = self.pick(120, 100.1, 100.095, -0.005, 1e20, "120", None)
            fields = {
                "_id": {"$oid": self.key("d", 6)},
                "name": self.text(),
                "price": price,
                "Name": "other case",
            }
            return self.json_value(
                {**fields, "dish_category": self.json_value(self.text())}
            )

        if collection == "restaurants":
            document["menu"] = self.json_value(self.some(make_menu_item, 8))
        else:
            document["tags"] = self.json_value(self.some(self.text, 2))
        return {
            "load_no": load_no,
            "collection_name": collection,
            "doc": self.json_text(document),
        }

    def delivery_record(self) -> Record:
        return {
            "order_id": self.key("o", 70),
            "order_date_created": self.time_text(),
            "delivery_id": self.key("v", 150),
            "deliveryman_id": self.key("m", 12),
            "delivery_address": self.text(),
            "delivery_time": self.time_text(),
            "rating": self.maybe(self.pick(0, 5, 7, 8, 9, 10, 10, 11), 0.2),
            "tips": self.pick(
                *[self.amount()] * 8, Decimal("99999999.99"), Decimal("-100000000.00")
            ),
        }

    def delivery_snapshots(self) -> list[Record]:
        records = [self.delivery_record() for _ in range(160)]
        snapshots = []
        for load_no in (1, 2, 3):
            for record in records:
                field, value = self.pick(*self.delivery_record().items())
                if self.random.random() < 0.4:
                    record[field] = value
                if self.random.random() < 0.85:
                    snapshots.append({"load_no": load_no, **record})
        self.random.shuffle(snapshots)
        return snapshots

    def person_line(self) -> Record:
        birth_date = self.pick(
            *[f"{2024 - age}-06-01" for age in BOUNDARY_AGES], "None", None
        )
        details = {
            "name": self.text(),
            "country": self.text(),
            "date_of_birthday": birth_date,
            "phone": self.text(),
        }
        record = {
            "id": self.maybe(self.number(25)),
            "registration_date": self.time_text(),
        }
        return record | self.pick(details, details, {})

    def message_line(self) -> Record:
        return {
            "msg_id": self.maybe(self.number(200)),
            "msg_time": self.time_text(),
            "msg_from": self.maybe(self.number(30)),
            "msg_to": self.maybe(self.number(60), 0.5),
            "text_message": self.text(),
            "msg_group_id": self.maybe(self.number(12)),
        }

    def tables(self) -> dict[str, list[Record]]:
        """Generate records for all twelve raw tables, keyed by table name."""
        snapshots = {
            table: [self.loyalty_row(table, row_id) for row_id in range(n_rows)]
            for table, n_rows in {
                "category": 4,
                "client": 5,
                "dish": 8,
                "payment": 90,
            }.items()
        }
        snapshots["payment"] += [
            self.loyalty_row("payment", boundary_id)
            for boundary_id in (2**63 - 1, -(2**63))
        ]
        version_keys = dict.fromkeys(
            (self.key("o", 60) or "o0", self.pick(1, 2, 3)) for _ in range(170)
        )
        orders = [self.order_version(*version_key) for version_key in version_keys]
        couriers = (
            {
                "load_no": self.pick(1, 2, 3),
                "deliveryman_id": self.key("m", 12),
                "name": self.text(),
            }
            for _ in range(110)
        )
        groups = (
            {
                "id": self.maybe(self.number(14)),
                "owner_id": self.maybe(self.number(30)),
                "group_name": self.text(),
                "created_date": self.time_text(),
            }
            for _ in range(30)
        )
        return {
            **{LOYALTY_TABLES[table]: rows for table, rows in snapshots.items()},
            "change_log": add_sequence_numbers(
                "log_id", (self.log_entry(snapshots) for _ in range(400)), step=3
            ),
            "order_docs": orders + orders[::5] + orders[:1] * 40,
            "doc_exports": add_sequence_numbers(
                "line_no", (self.export_line() for _ in range(220)), step=3
            ),
            "api_delivery": add_sequence_numbers(
                "record_no", self.delivery_snapshots(), step=11
            ),
            "api_deliveryman": add_sequence_numbers("record_no", couriers),
            "chat_people": add_sequence_numbers(
                "line_no", (self.person_line() for _ in range(120))
            ),
            "chat_groups": add_sequence_numbers("line_no", groups),
            "chat_messages": add_sequence_numbers(
                "line_no", (self.message_line() for _ in range(450)), step=2
            ),
        }
