"""Reports on chat groups and message senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tierhouse.defaults import REPORT_YEAR
from tierhouse.functions.ages import age_band, age_in_years
from tierhouse.functions.hashing import hash_key
from tierhouse.operators.sequences import detect_state_changes
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.plans.age_groups import DEFAULT_TOP_GROUPS
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.messaging import PEOPLE
from tierhouse.storage.scratch import materialize


def top_groups(
    spark: SparkSession, folder: str, top_n: int = DEFAULT_TOP_GROUPS
) -> DataFrame:
    """Return the ``top_n`` groups by message count, with their titles and distinct sender counts."""
    extracts = Extracts(spark, folder)
    activity = (
        extracts.messages()
        .dropna(subset=["msg_group_id"])
        .groupBy(col("msg_group_id").alias("group_id"))
        .agg(count("*").alias("messages"), count_distinct("msg_from").alias("senders"))
        .withColumn("hk_group_id", hash_key("group_id"))
    )
    titles = extracts.groups().select(
        col("id").alias("group_id"), col("group_name").alias("title")
    )
    most_active = materialize(
        activity.orderBy(desc("messages"), "hk_group_id").limit(top_n)
    )
    most_active = most_active.join(
        titles.join(broadcast(most_active), "group_id", "left_semi"), "group_id", "left"
    )
    entry = struct(
        -col("messages"), "hk_group_id", "group_id", "title", "messages", "senders"
    )
    ranking = most_active.agg(sort_array(collect_list(entry)).alias("ranking"))
    return ranking.select(posexplode("ranking").alias("pos", "entry")).select(
        (col("pos") + 1).alias("place"),
        *[
            f"entry.{name}"
            for name in ("group_id", "hk_group_id", "title", "messages", "senders")
        ],
    )


def with_sender_age_group(
    df: DataFrame, extracts: Extracts, year: int, spread_by: str
) -> DataFrame:
    """Add the sender's ``age_group`` in ``year``, dropping rows whose ``msg_from`` is not a known person."""
    age_groups = extracts.people().select(
        col("id").alias("msg_from"),
        age_band(age_in_years("date_of_birthday", year)).alias("age_group"),
    )
    hot_keys = HotKeys.find(extracts.table("chat_messages"), ["msg_from"])
    return lookup(df, age_groups, ["msg_from"], spread_by=[spread_by], hot=hot_keys)


def group_age_profiles(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the age distribution of senders in each group."""
    extracts = Extracts(spark, folder)
    group_messages = extracts.messages().dropna(subset=["msg_group_id"])
    sender_activity = group_messages.groupBy(
        col("msg_group_id").alias("group_id"), "msg_from"
    ).count()
    profiles = (
        with_sender_age_group(sender_activity, extracts, year, spread_by="group_id")
        .groupBy("group_id", "age_group")
        .agg(count("*").alias("user_count"), F.sum("count").alias("messages"))
    )
    return profiles.withColumn(
        "share",
        col("user_count") / F.sum("user_count").over(Window.partitionBy("group_id")),
    )


def group_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each known group's owner, messages, senders and active period, including groups with no messages."""
    extracts = Extracts(spark, folder)
    groups = extracts.groups().select(
        col("id").alias("group_id"), col("group_name").alias("title"), "owner_id"
    )
    sender_activity = (
        extracts.messages()
        .dropna(subset=["msg_group_id"])
        .groupBy(col("msg_group_id").alias("group_id"), "msg_from")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    owners = groups.select(
        "group_id", col("owner_id").alias("msg_from"), lit(True).alias("is_owner")
    )
    activity = (
        sender_activity.join(owners, ["group_id", "msg_from"], "left")
        .groupBy("group_id")
        .agg(
            F.sum("messages").alias("messages"),
            count("msg_from").alias("senders"),
            F.sum(when(col("is_owner"), col("messages"))).alias("owner_messages"),
            F.min("first").alias("first_message"),
            F.max("last").alias("last_message"),
        )
    )
    owner_names = extracts.people().select(
        col("id").alias("owner_id"), col("name").alias("owner_name")
    )
    hot_keys = HotKeys.find(extracts.table("chat_groups"), ["owner_id"])
    summary = groups.join(activity, "group_id", "left").fillna(
        0, ["messages", "senders", "owner_messages"]
    )
    enriched = lookup(
        summary,
        owner_names,
        ["owner_id"],
        spread_by=["group_id"],
        how="left",
        hot=hot_keys,
    )
    return enriched.select("group_id", "title", "owner_name", *activity.columns[1:])


def person_satellite_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return a satellite version for each change to a person's attributes, skipping consecutive duplicates."""
    people = PEOPLE.typed(
        Extracts(spark, folder).table(PEOPLE.table)
    ).withColumnRenamed("e_mail", "email")
    attrs = ["name", "date_of_birthday", "country", "phone", "email"]
    versions = detect_state_changes(
        people.dropna(subset=["id"]).select("id", "line_no", *attrs),
        ["id"],
        "line_no",
        attrs,
    )
    return versions.select(
        hash_key("id").alias("hk_person_id"),
        "version",
        "line_no",
        *attrs,
        col("superseded_at").isNull().alias("is_current"),
    )
