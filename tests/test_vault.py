"""End-to-end tests for the messaging warehouse, from CSV files to the age mart, run through the CLI."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows
from tests.landing import add_sequence_numbers, raw_frame, write_landing
from tierhouse.cli import main
from tierhouse.functions.hashing import hash_key
from tierhouse.operators.checks import ConstraintError, require_keys
from tierhouse.plans import vault, vault_delta
from tierhouse.plans.age_groups import AGE_MART, user_age_groups
from tierhouse.plans.loads import messaging_delta_load, messaging_full_load
from tierhouse.plans.staging import ChatFolder
from tierhouse.plans.vault_queries import vault_build
from tierhouse.storage.buckets import BucketSpec
from tierhouse.storage.warehouse import Warehouse

LOADED_AT = datetime(2025, 1, 10)

# Synthetic test data; all people and messages are fictional.
FILES = {
    "chat_people": """id,name,registration_date,country,date_of_birthday,phone,e_mail
1,Ann,2020-01-01,X,1950-01-01,1,a@x.example
2,Bo,2020-01-01,X,2006-12-31,123456789012345678901,b@x.example
3,Cy,2020-01-01,X,unknown,3,c@x.example
4,Di,2020-01-01,X,1990-01-01,4,d@x.example
1,Ann,2020-01-01,X,2007-01-01,1,a@x.example
x,Nobody,2020-01-01,X,1990-01-01,5,e@x.example
""",
    "chat_groups": """id,owner_id,group_name,created_date
1,4,One,2021-01-01
11,4,Eleven,2021-01-01
""",
    "chat_messages": """msg_id,msg_time,msg_from,msg_to,text_message,msg_group_id
1,2024-01-01 10:00:00.123456789,1,4,hello,11
11,2024-01-01 10:00:01,2,4,hello,1
12,2024-01-01 10:00:02,2,4,hello,1
13,never,3,4,hello,1
14,2024-01-01 10:00:03,9,4,from a stranger,7
15,2024-01-01 10:00:04,4,1,in private,
""",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("csv")
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for name, text in FILES.items():
        (landing_dir / f"{name}.csv").write_text(text)
    path_args = [f"--landing={landing_dir}", f"--warehouse={warehouse_dir}"]
    main(
        [
            "vault-load",
            *path_args,
            f"--loaded-at={LOADED_AT}",
            "--year=2024",
            "--number-lines",
        ]
    )
    return Warehouse(spark, str(warehouse_dir))


def test_age_mart_counts_each_known_sender_once_using_latest_record(loaded):
    assert_same_rows(loaded.read(AGE_MART), [("0-17", 1), ("18-25", 1), ("61+", 1)])


def test_age_mart_year_and_group_count_are_configurable(loaded):
    age_groups_df = user_age_groups(
        vault.read_vault_tables(loaded.snapshot()), year=2040, groups=1
    )
    assert_same_rows(age_groups_df, [("26-35", 1), ("61+", 1)])


def test_vault_tables_share_load_metadata_and_links_have_no_null_keys(loaded):
    tables = {
        name: df.collect()
        for name, df in vault.read_vault_tables(loaded.snapshot()).items()
    }
    assert len(tables) == 9
    assert {
        (row.source, row.load_date) for rows in tables.values() for row in rows
    } == {("source_system", LOADED_AT)}
    assert [
        len(tables[name]) for name in ("l_groups", "l_person_chat", "l_chat_owners")
    ] == [5, 6, 2]


def test_orphan_report_matches_full_foreign_key_audit(loaded):
    tables = vault.read_vault_tables(loaded.snapshot())
    expected = [
        ("l_groups", "hk_group_id", sha256(b"7").hexdigest(), 1),
        ("l_person_chat", "hk_person_id", sha256(b"9").hexdigest(), 1),
    ]
    assert len(vault.foreign_keys(tables)) == 9
    assert_same_rows(loaded.read(vault.ORPHAN_REPORT), expected)
    assert_same_rows(vault.vault_orphans(tables), expected)


def test_rows_without_id_are_quarantined_and_invalid_values_reported(loaded):
    assert_same_rows(
        loaded.read("quarantine/chat_people").select("name", "reason"),
        [("Nobody", "no id")],
    )
    violations_df = loaded.read("reports/chat_people_misfits").select(
        "row_no", "column_name", "problem"
    )
    assert_same_rows(
        violations_df,
        [
            (2, "phone", "too_long"),
            (3, "date_of_birthday", "bad_time"),
            (6, "id", "bad_number"),
        ],
    )


def test_duplicate_vault_key_aborts_commit(loaded):
    version = loaded.version()
    people_df = loaded.read("staging/chat_people")
    with pytest.raises(ConstraintError, match="h_people"), loaded.publishing() as draft:
        vault.replace_vault_tables(
            draft, vault.build_person_tables(people_df.union(people_df)), LOADED_AT
        )
    assert loaded.version() == version


@pytest.mark.parametrize("extra", ["b", None])
@pytest.mark.parametrize("faulty", ["bucketed", "plain"])
def test_null_or_duplicate_key_is_detected_in_bucketed_and_unbucketed_tables(
    spark, warehouse, faulty, extra
):
    bucket_specs = {"bucketed": BucketSpec(3, "key"), "plain": None}
    with warehouse.publishing() as draft:
        for table, bucket_spec in bucket_specs.items():
            keys = [("a",), ("b",), ("c",), (extra if table == faulty else "d",)]
            draft.replace(
                table, spark.createDataFrame(keys, "key string"), buckets=bucket_spec
            )
    with pytest.raises(ConstraintError, match=rf"keys in {faulty}\.key \(\d rows\)$"):
        require_keys(
            [(table, warehouse.read(table), "key") for table in bucket_specs],
            bucketed=["bucketed"],
        )


def test_delta_appends_new_keys_and_changed_rows_idempotently_and_updates_orphan_report(
    spark, loaded, tmp_path
):
    def collect_rows(table):
        return loaded.read(vault.VAULT_PREFIX + table).collect()

    lines_by_table = {
        "chat_people": [
            "1,Ann,,X,2007-01-01,1,a@x.example",
            "4,Dee,,X,1990-01-01,4,",
            "9,Stranger,,X,,9,",
            ",,,,,,",
        ],
        "chat_groups": [],
        "chat_messages": [
            "14,2024-01-01 10:00:03,9,4,from a stranger,7",
            "16,2024-01-02,1,4,again,7",
        ],
    }
    for table, lines in lines_by_table.items():
        numbered_lines = [
            f"{line_no},{line}" for line_no, line in enumerate(lines, start=100)
        ]
        (tmp_path / f"{table}.csv").write_text(
            "\n".join(["line_no," + FILES[table].split()[0], *numbered_lines])
        )
    people_before = collect_rows("s_person_info")
    command = [
        "vault-delta",
        f"--landing={tmp_path}",
        f"--warehouse={loaded.folder.path}",
        "--loaded-at=2025-01-11",
    ]
    main(command)
    version = loaded.version()
    main(command)

    assert loaded.version() == version
    assert_same_rows(
        [
            row[:-1]
            for row in collect_rows("s_person_info")
            if row.load_date == LOADED_AT
        ],
        people_before,
    )
    assert sorted(
        row.name for row in collect_rows("s_person_info") if row.source_line
    ) == ["Dee", "Stranger"]
    assert [row.msg_id for row in collect_rows("h_chats") if row.source_line] == ["16"]
    assert_same_rows(
        loaded.read(vault.ORPHAN_REPORT),
        [("l_groups", "hk_group_id", sha256(b"7").hexdigest(), 2)],
    )
    assert loaded.read("quarantine/chat_people").count() == 2


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_delta_runs_change_detection_only_for_recurring_ids(
    spark, warehouse, monkeypatch, broadcast_ids
):
    # Synthetic test messages.
    messages = [
        *[(key, "hello") for key in range(40)],
        (3, "hello"),
        (4, "edited"),
        (30, "edited"),
    ]
    records = add_sequence_numbers(
        "line_no",
        [
            {"msg_id": key, "text_message": text, "msg_group_id": 1}
            for key, text in messages
        ],
    )
    compared_counts = []
    original_changed_versions = vault_delta._changed_versions

    def spy_changed_versions(incoming_df, existing_df):
        if "hk_msg_id" in incoming_df.columns:
            compared_counts.append(
                (incoming_df.count(), 0 if existing_df is None else existing_df.count())
            )
        return original_changed_versions(incoming_df, existing_df)

    monkeypatch.setattr(vault_delta, "_changed_versions", spy_changed_versions)
    monkeypatch.setattr(vault_delta, "MAX_BROADCAST_IDS", broadcast_ids)
    for batch in (records[:20], records[20:]):
        sources = {
            table: raw_frame(spark, table, batch if table == "chat_messages" else [])
            for table in FILES
        }
        orphans_df = messaging_delta_load(
            spark, sources, warehouse.folder.path, LOADED_AT
        )

    assert compared_counts == [(0, 0), (4, 2)]
    versions_df = warehouse.read(vault.VAULT_PREFIX + "s_chat_info").select(
        "hk_msg_id", "text_msg"
    )
    assert_same_rows(
        versions_df,
        [(sha256(b"%d" % key).hexdigest(), text) for key, text in set(messages)],
    )
    assert [
        warehouse.read(vault.VAULT_PREFIX + name).count()
        for name in ("h_chats", "l_groups")
    ] == [40, 40]
    assert_same_rows(
        orphans_df, [("l_groups", "hk_group_id", sha256(b"1").hexdigest(), 40)]
    )


def test_hash_keys_are_compressed_on_disk(spark, warehouse, tmp_path):
    with warehouse.publishing() as draft:
        draft.replace(
            "keys",
            spark.range(10_000, numPartitions=1).select(hash_key("id").alias("key")),
        )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 40 * 10_000
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session that simulates large tables by disabling auto-broadcast joins and shrinking buckets."""
    monkeypatch.setattr(vault, "BUCKET_ROWS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_message_tables_are_joined_without_shuffle(as_if_large, tmp_path, capsys):
    # Synthetic test messages.
    records = [
        {"msg_id": key, "text_message": f"text {key}", "msg_group_id": key % 2 or None}
        for key in range(9)
    ]
    messages_df = vault_build(
        as_if_large,
        write_landing(tmp_path, chat_messages=add_sequence_numbers("line_no", records)),
    )
    messages_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected = [
        (str(key), f"text {key}", sha256(b"1").hexdigest() if key % 2 else None)
        for key in range(9)
    ]
    assert_same_rows(messages_df.select("msg_id", "text_msg", "hk_group_id"), expected)


def test_bucketed_table_supports_appends_and_leaves_session_catalog_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% here"))
    tables_before = spark.catalog.listTables()
    with warehouse.publishing() as draft:
        draft.replace("numbers", spark.range(10), buckets=BucketSpec(3, "id"))
    assert_same_rows(warehouse.read("numbers"), spark.range(10))
    with warehouse.publishing() as draft:
        draft.append("numbers", spark.range(10, 15), part=1)
    assert_same_rows(warehouse.read("numbers"), spark.range(15))
    assert spark.catalog.listTables() == tables_before


def test_age_mart_joins_links_without_shuffling_messages_after_full_load(
    as_if_large, tmp_path, capsys
):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    chat_folder = ChatFolder(str(tmp_path), number_lines=True)
    warehouse_dir = str(tmp_path / "warehouse")
    mart_df = messaging_full_load(
        as_if_large, chat_folder, warehouse_dir, LOADED_AT, year=2024
    )
    assert_same_rows(mart_df, [("0-17", 1), ("18-25", 1), ("61+", 1)])
    user_age_groups(
        vault.read_vault_tables(Warehouse(as_if_large, warehouse_dir).snapshot()),
        year=2024,
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "hashpartitioning(hk_person_id" in plan
        and "hashpartitioning(hk_msg_id" not in plan
    )
