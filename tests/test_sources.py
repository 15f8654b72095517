"""Round-trip tests for CSV files, JSON exports, REST responses and JDBC tables."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial
from hashlib import sha256
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import btrim, col, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from tests.landing import EDGE_CASE_STRINGS, to_export_timestamp
from tierhouse.operators.frames import MissingColumnError, create_literal_df
from tierhouse.sources import csv_records, rest
from tierhouse.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    MalformedCsvError,
    read_csv,
    write_csv,
)
from tierhouse.sources.documents import order_docs_from_exports, read_export_files
from tierhouse.sources.file_order import FILE_POSITION_COLUMN
from tierhouse.sources.jdbc import Database, default_database
from tierhouse.sources.schemas import get_raw_schema
from tierhouse.storage.scratch import SHARED_FOLDER_SETTING


def test_csv_round_trip_preserves_text_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rows = [
        (text, str(number))
        for number, text in enumerate(
            [*EDGE_CASE_STRINGS, None, "text,number", "#x", "\r", "y" * 100_000]
        )
    ]
    write_csv(
        create_literal_df(spark, rows, "text string, number string"),
        str(tmp_path / "files"),
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "files"), ["text", "number"]), rows)


def test_read_csv_uses_per_file_headers_and_numbers_rows_in_file_order(spark, tmp_path):
    (tmp_path / "a file.csv").write_bytes(b'\xef\xbb\xbfid,name\r\n1,"x, y"\r\n2,z\r\n')
    (tmp_path / "b.csv").write_text('"name",extra,id\nw,ignored,3\n')
    df = read_csv(spark, str(tmp_path), ["id", "name"], number_as="line_no")
    assert df.orderBy("line_no").drop("line_no").collect() == [
        ("1", "x, y"),
        ("2", "z"),
        ("3", "w"),
    ]
    assert df.select("line_no").distinct().count() == 3


def test_wrong_field_count_raises_or_is_flagged_as_corrupt(spark, tmp_path):
    # Synthetic records, some intentionally malformed.
    (tmp_path / "a.csv").write_text(
        "id,text,group,extra\n1,well, 5,7,x\n2,fine,7,x\n3,short\n"
    )
    with pytest.raises(MalformedCsvError):
        read_csv(spark, str(tmp_path), ["id", "group"])
    df = read_csv(spark, str(tmp_path), ["id", "group"], keep_broken=True)
    expected = [
        (None, None, "1,well, 5,7,x"),
        ("2", "7", None),
        (None, None, "3,short"),
    ]
    assert_same_rows(
        df.withColumn(CORRUPT_RECORD_COLUMN, btrim(CORRUPT_RECORD_COLUMN, lit("\n"))),
        expected,
    )


@pytest.mark.parametrize("opened", ['1,"never closed,7', '1,text,"7'])
def test_read_csv_raises_on_unclosed_quote_spanning_records(spark, tmp_path, opened):
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,text,group", opened, *[f"{n},hello,7" for n in range(2, 101)]])
    )
    with pytest.raises(MalformedCsvError, match="never closed"):
        read_csv(spark, str(tmp_path), ["id", "text", "group"], keep_broken=True)


def test_rows_are_numbered_in_order_across_file_splits_without_shuffle(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    for name, numbers in {
        "day 9.csv": range(60_000),
        "day 10.csv": range(60_000, 90_000),
    }.items():
        (tmp_path / name).write_text(
            "".join(f"{number},x\n" for number in ["n", *numbers])
        )
    df = read_csv(session, str(tmp_path), ["n"], number_as="line_no", line_breaks=False)
    assert len(df.inputFiles()) > 2
    assert [int(row.n) for row in df.orderBy("line_no").collect()] == list(
        range(90_000)
    )
    lines_df = read_export_files(session, str(tmp_path), "orders", load_no=1)
    lines_df.explain()
    assert (
        "partitioning" not in capsys.readouterr().out
        and lines_df.select("line_no").distinct().count() == 90_002
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_csv_is_parsed_in_parallel(spark, tmp_path, ending):
    # Synthetic edge-case strings and one intentionally malformed record. The longest string spans several blocks.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "70k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "",
        "\r",
        "n,text",
        "long\n" * 50_000,
        *[f'a "{n}",\n\nb' for n in range(9_000)],
    ]
    quoted = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    lines = [
        "n,text",
        *[f"{n},{text}" for n, text in enumerate(quoted)],
        "",
        "#,3",
        "#,5",
        "1,2,3",
    ]
    (tmp_path / "a file.csv").write_bytes(ending.join(lines).encode("utf-8-sig"))
    df = read_csv(
        session, str(tmp_path), ["n", "text"], number_as="line_no", keep_broken=True
    )
    assert len(df.inputFiles()) > 2
    expected = [(str(n), text, None) for n, text in enumerate(texts)]
    expected += [("#", "3", None), ("#", "5", None), (None, None, "1,2,3")]
    assert (
        df.orderBy("line_no").select("n", "text", CORRUPT_RECORD_COLUMN).collect()
        == expected
    )


def test_unescaped_quotes_in_large_file_do_not_merge_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "70k")
    rows = [(str(number), '5" disk') for number in range(9_000)]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, [("n", "text"), *rows])))
    assert_same_rows(read_csv(session, str(tmp_path), ["n", "text"]), rows)


def test_large_files_are_split_without_materializing_extra_copies(spark, tmp_path):
    session = spark.newSession()
    input_dir = tmp_path / "files"
    scratch_dir = tmp_path / "scratch"
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(scratch_dir))
    rows = [
        (str(n), sha256(b"%d" % n).hexdigest() + "\nmore" * (n % 3))
        for n in range(20_000)
    ]
    write_csv(
        create_literal_df(spark, rows, "n string, text string").repartition(2),
        str(input_dir),
    )
    assert_same_rows(read_csv(session, str(input_dir), ["n", "text"]), rows)
    input_bytes, scratch_bytes = (
        sum(file.stat().st_size for file in directory.rglob("part-*"))
        for directory in (input_dir, scratch_dir)
    )
    assert 0 < scratch_bytes < 0.7 * input_bytes


@pytest.mark.parametrize("block_bytes", [37, 150, 400])
def test_records_stay_intact_across_block_boundaries(spark, tmp_path, block_bytes):
    # Synthetic edge-case strings. Some embedded lines look like CSV records.
    fragments = ["\n", "\r\n", '""', ",", "щи" * 9, "\n1,2,3\n"]
    session = spark.newSession()
    rng = Random(block_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)

    def generate_field():
        return (
            '"' + "".join(rng.choices(fragments, k=rng.choice([0, 0, 1, 3, 8]))) + '"'
        )

    files = {
        tmp_path
        / f"{name}.csv": [
            f"{n},{generate_field()},{generate_field()}" for n in range(25)
        ]
        for name in "abc"
    }
    for file, records in files.items():
        file.write_bytes("\r\n".join(["n,a,b", *records, ""]).encode())
    actual = (
        csv_records.split_records(session, list(map(str, files)), fields=3)
        .orderBy(FILE_POSITION_COLUMN)
        .collect()
    )
    assert [row.record for row in actual] == [
        record for records in files.values() for record in records
    ]


@pytest.mark.parametrize("stray", [{10}, {10, 20}, {10, 19_990}])
def test_only_large_file_with_unescaped_quotes_is_read_unsplit(spark, tmp_path, stray):
    # Synthetic records with intentionally unescaped quotes.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "70k")
    unescaped_rows = [
        (str(n), 'size 5"' if n in stray else "plain") for n in range(20_000)
    ]
    multiline_rows = [(str(n), "two\nlines") for n in range(20_000)]
    (tmp_path / "a 100% odd+é.csv").write_text(
        "\n".join(map(",".join, [("n", "text"), *unescaped_rows]))
    )
    (tmp_path / "b.csv").write_text(
        "\n".join(["n,text", *[f'{n},"{text}"' for n, text in multiline_rows]])
    )
    df = read_csv(session, str(tmp_path), ["n", "text"], number_as="line_no")
    assert len(df.inputFiles()) > 2
    assert (
        df.orderBy("line_no").drop("line_no").collect()
        == unescaped_rows + multiline_rows
    )


def test_no_records_are_lost_when_block_size_changes_between_scans(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_materialize = csv_records.materialize
    session.conf.set("spark.sql.files.maxPartitionBytes", "70k")

    def materialize_and_change_block_size(blocks_df):
        materialized_df = original_materialize(blocks_df)
        session.conf.set("spark.sql.files.maxPartitionBytes", "35k")
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", materialize_and_change_block_size)
    rows = [(str(n), "two\nlines") for n in range(9_000)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["n,text", *[f'{n},"{text}"' for n, text in rows]])
    )
    assert_same_rows(read_csv(session, str(tmp_path), ["n", "text"]), rows)


@pytest.mark.parametrize("header", ["id", "id,surname"])
def test_read_csv_raises_when_any_file_is_missing_a_column(spark, tmp_path, header):
    (tmp_path / "good.csv").write_text("id,name\n1,x\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n2\n")
    with pytest.raises(MissingColumnError):
        read_csv(spark, str(tmp_path), ["id", "name"])


def test_json_array_export_is_parsed_into_order_rows(spark, tmp_path):
    ordered_at = datetime(2024, 4, 22, 10, 7, 2, 100000)
    document = {
        "_id": {"$oid": "o1"},
        "client": {"id": {"$oid": "c1"}},
        "order_date": to_export_timestamp(ordered_at),
        "ordered_dish": [
            {"quantity": 2, "id": {"$oid": "d1"}, "name": "Щи", "price": 10.5}
        ],
        "cost": 21,
        "statuses": [{"status": "OPEN", "order_date": "2024-04-22 08:00:00"}],
    }
    (tmp_path / "orders.json").write_text(
        json.dumps([document | {"cost": 1}, document, {"no": "id"}], indent=2)
    )
    orders_df = order_docs_from_exports(
        read_export_files(spark, str(tmp_path), "orders", load_no=4, arrays=True)
    )
    assert (
        orders_df.schema.simpleString() == get_raw_schema("order_docs").simpleString()
    )
    (order,) = orders_df.collect()
    assert (
        order.order_id,
        order.load_no,
        order.client.id,
        order.order_date,
        order.cost,
    ) == ("o1", 4, "c1", ordered_at, 21)
    assert order.ordered_dish == [("d1", "Щи", Decimal("10.50"), 2)]
    assert order.statuses == [("OPEN", None, "2024-04-22 08:00:00")]


def test_resource_urls_include_table_name_and_page():
    endpoint = "https://couriers.example/data"
    assert rest.resource_urls(endpoint, "delivery") == [
        f"{endpoint}?table_name=delivery"
    ]
    assert (
        rest.resource_urls(endpoint, "delivery", pages=2)[1]
        == f"{endpoint}?table_name=delivery&page=2"
    )


@pytest.fixture
def read_couriers(spark, tmp_path, monkeypatch):
    """Return a courier reader that uses the HTTP code path, with service URLs patched to local file URLs."""

    def read(*pages):
        monkeypatch.setattr(
            rest,
            "resource_urls",
            lambda *_: [(tmp_path / page).as_uri() for page in pages],
        )
        return rest.read_resource(
            spark, "https://couriers.example/data", "deliveryman", load_no=2
        )

    return read


def test_pages_are_fetched_once_and_records_are_numbered_in_order(
    read_couriers, tmp_path
):
    pages = {
        "first": [{"_id": "m1", "name": "O'Neil"}, {"name": None, "_id": "m2"}],
        "second": [{"_id": "m1"}],
    }
    for name, records in pages.items():
        (tmp_path / name).write_text(json.dumps(records))
    couriers_df = (
        read_couriers(*pages).orderBy("record_no").drop("record_no", "element")
    )
    (tmp_path / "first").write_text("[]")
    assert couriers_df.collect() == [
        (2, "m1", "O'Neil"),
        (2, "m2", None),
        (2, "m1", None),
    ]


def test_saved_pages_use_natural_sort_order_and_accept_mixed_value_types(
    spark, tmp_path
):
    (resource_dir := tmp_path / "deliveryman").mkdir()
    names = {1: '"Old"', 2: '{"z": [1.50, "a"], "a": true}', 10: "1.20e1"}
    for page, name in names.items():
        (resource_dir / f"2025-01-10-page{page}.json").write_text(
            f'[{{"_id": "m1", "name": {name}}}]'
        )
    couriers = (
        rest.read_resource(spark, str(tmp_path), "deliveryman")
        .orderBy("record_no")
        .collect()
    )
    assert [courier.name for courier in couriers] == [
        "Old",
        '{"z":[1.50,"a"],"a":true}',
        "12",
    ]
    (resource_dir / "2025-01-10-page01.json").write_text("[]")
    with pytest.raises(ValueError, match="came first"):
        rest.read_resource(spark, str(tmp_path), "deliveryman")


def test_read_resource_raises_on_failed_fetch_or_unknown_resource(
    spark, read_couriers, tmp_path
):
    with pytest.raises((PySparkException, Py4JJavaError), match="URLError"):
        read_couriers("absent")
    with pytest.raises(rest.UnknownResourceError):
        rest.read_resource(spark, str(tmp_path), "vehicles")


def test_jdbc_read_partitions_are_balanced_with_outlier_keys(spark):
    outliers_df = create_literal_df(
        spark, [(2**63 - 1,), (-(2**63),), (None,)], "id bigint"
    )
    df = (
        spark.range(400)
        .union(outliers_df)
        .withColumn("note", when(col("id") != 7, " it's "))
    )
    with default_database(spark) as embedded_db:
        database = replace(embedded_db, connections=4, batch_size=10)
        database.replace_rows("notes", df)
        extracted_df = database.read_table("notes", df.schema, "id")
        partition_sizes = [
            size
            for _, size in extracted_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert 3 <= len(partition_sizes) <= 4 and max(partition_sizes) <= 155
        assert_same_rows(extracted_df, df)


def test_failed_jdbc_overwrite_preserves_existing_rows(spark):
    with default_database(spark) as database:
        database.replace_rows("numbers", spark.range(3))
        with pytest.raises(Py4JJavaError):
            database.replace_rows(
                "numbers", spark.range(9).withColumn("unknown_column", lit(1))
            )
        assert_same_rows(
            database.read_table("numbers", spark.range(0).schema, "id"), spark.range(3)
        )


def test_task_retry_does_not_publish_duplicate_rows(spark):
    pending_duplicates = [spark.range(2)]

    class DuplicateInsertDatabase(Database):
        def append_rows(self, table, df):
            super().append_rows(
                table, df.union(pending_duplicates.pop()) if pending_duplicates else df
            )

    with default_database(spark) as database:
        DuplicateInsertDatabase(spark, database.url).replace_rows(
            "numbers", spark.range(5)
        )
        assert_same_rows(
            database.read_table("numbers", spark.range(0).schema, "id"), spark.range(5)
        )


def test_shared_database_requires_utc_jvm_time_zone(spark, request):
    time_zone_cls = spark._jvm.java.util.TimeZone
    request.addfinalizer(partial(time_zone_cls.setDefault, time_zone_cls.getDefault()))
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Etc/UTC"))
    Database(spark, "jdbc:postgresql://db.example/loyalty")
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Berlin"))
    with pytest.raises(RuntimeError, match="UTC"):
        Database(spark, "jdbc:postgresql://db.example/loyalty")
