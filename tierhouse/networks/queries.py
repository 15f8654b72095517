"""Graph reports for the messaging network and for client identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from tierhouse.functions.hashing import hash_key
from tierhouse.networks.components import connected_components, label_by_min_node
from tierhouse.networks.propagation import page_rank, propagate_labels
from tierhouse.networks.reach import find_nearest_origins
from tierhouse.operators.skew import lookup
from tierhouse.plans.age_groups import DEFAULT_TOP_GROUPS, busiest_groups
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize


def contacts(messages: DataFrame) -> DataFrame:
    """Count messages per sender and recipient as ``src, dst, weight`` edges, excluding messages to self."""
    non_self_messages = messages.where(col("msg_from") != col("msg_to"))
    return (
        non_self_messages.groupBy("msg_from", "msg_to")
        .count()
        .toDF("src", "dst", "weight")
    )


def chat_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the message graph, each identified by its smallest person id."""
    components = connected_components(contacts(Extracts(spark, folder).messages()))
    return label_by_min_node(components).toDF(
        "person_id", "component_id", "component_size"
    )


def chat_influence_rank(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Compute each person's PageRank score in the sender-to-recipient message graph."""
    return page_rank(contacts(Extracts(spark, folder).messages()), iterations).toDF(
        "person_id", "score"
    )


def chat_communities(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Detect communities in the message graph using label propagation."""
    labels = propagate_labels(contacts(Extracts(spark, folder).messages()), iterations)
    with_sizes = lookup(
        labels, labels.groupBy("label").count(), ["label"], spread_by=["node"]
    )
    return with_sizes.select("node", "label", "count").toDF(
        "person_id", "community_id", "community_size"
    )


def owner_reach(
    spark: SparkSession, folder: str, groups: int = DEFAULT_TOP_GROUPS
) -> DataFrame:
    """Compute each reachable person's hop distance from the nearest owner of one of the most active groups."""
    extracts = Extracts(spark, folder)
    top_group_ids = busiest_groups(
        extracts.messages(), "msg_group_id", hash_key("msg_group_id"), groups
    )
    top_groups = extracts.groups().join(
        top_group_ids, col("id") == col("msg_group_id"), "left_semi"
    )
    owners = top_groups.select(col("owner_id").alias("node")).dropna()
    return find_nearest_origins(contacts(extracts.messages()), owners).toDF(
        "person_id", "hops", "nearest_owner_id"
    )


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a master id to client accounts linked, directly or transitively, by a shared phone or email.

    Accounts that share a contact are linked to the smallest of their ids rather than pairwise, so even a
    very common contact adds only one edge per account.
    """
    phone = regexp_replace("phone", "[^0-9]+", "")
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    clients = Extracts(spark, folder).documents("clients")
    accounts = materialize(
        clients.select(
            col("doc_id").alias("node"), array(phone, email).alias("contacts")
        )
    )
    match_keys = accounts.select(
        "node", posexplode("contacts").alias("kind", "contact")
    ).where(col("contact") != "")
    key_stats = match_keys.groupBy("kind", "contact").agg(
        F.min("node").alias("dst"), count("*").alias("accounts")
    )
    matches = lookup(
        match_keys,
        key_stats.where(col("accounts") > 1),
        ["kind", "contact"],
        spread_by=["node"],
    )
    components = connected_components(
        matches.where(col("node") != col("dst")).withColumnRenamed("node", "src")
    )
    clusters = accounts.join(label_by_min_node(components), "node", "left")
    return clusters.select(
        col("node").alias("client_id"),
        coalesce("smallest", "node").alias("master_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
