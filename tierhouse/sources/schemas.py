"""Declared schemas for the raw source tables, used instead of schema inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_TABLES = {
    "src_category": "category_id bigint, name string, bonus_percent decimal(10,2), min_payment decimal(10,2)",
    "src_client": "client_id bigint, bonus_balance decimal(10,2), category_id bigint",
    "src_dish": "dish_id bigint, name string, price decimal(10,2)",
    "src_payment": """
        payment_id bigint, client_id bigint, dish_id bigint, dish_amount int, order_id bigint,
        order_time timestamp_ntz, order_sum decimal(10,2), tips decimal(10,2)""",
    "change_log": "log_id bigint, table_name string, log_time timestamp_ntz, payload string",
    "order_docs": """
        order_id string, load_no int, restaurant struct<id:string>, order_date timestamp_ntz,
        client struct<id:string>,
        ordered_dish array<struct<id:string, name:string, price:decimal(18,2), quantity:int>>,
        payed_by_bonuses decimal(18,2), cost decimal(18,2), payment decimal(18,2), bonus_for_visit decimal(18,2),
        statuses array<struct<status:string, time:string, order_date:string>>,
        final_status string, update_time timestamp_ntz""",
    "doc_exports": "line_no bigint, load_no int, collection_name string, doc string",
    "order_exports": "line_no bigint, load_no int, doc string",
    "api_responses": "response_no bigint, fetch_no int, resource string, status_code int, body string",
    "api_delivery": """
        record_no bigint, load_no int, order_id string, order_date_created string, delivery_id string,
        deliveryman_id string, delivery_address string, delivery_time string, rating int, tips decimal(18,2)""",
    "api_deliveryman": "record_no bigint, load_no int, deliveryman_id string, name string",
    "chat_people": """
        line_no bigint, id bigint, name string, registration_date string, country string,
        date_of_birthday string, phone string, e_mail string""",
    "chat_groups": "line_no bigint, id bigint, owner_id bigint, group_name string, created_date string",
    "chat_messages": """
        line_no bigint, msg_id bigint, msg_time string, msg_from bigint, msg_to bigint, text_message string,
        msg_group_id bigint""",
}

# Loyalty database tables, keyed by their name in the change log. The first column of each is its primary key.
LOYALTY_TABLES = {
    "category": "src_category",
    "client": "src_client",
    "dish": "src_dish",
    "payment": "src_payment",
}

DELIVERY_SOURCES = (
    *LOYALTY_TABLES.values(),
    "change_log",
    "order_docs",
    "doc_exports",
    "api_delivery",
    "api_deliveryman",
)

# Same as DELIVERY_SOURCES, but with orders as undecoded export lines.
EXPORT_SOURCES = tuple(
    "order_exports" if table == "order_docs" else table for table in DELIVERY_SOURCES
)


def get_raw_schema(table: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(RAW_TABLES[table])
