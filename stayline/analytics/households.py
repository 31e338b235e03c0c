"""Household detection: group accounts linked directly or transitively by phone or email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from stayline.analytics.value import with_contract_totals
from stayline.functions.text import email_key, phone_key
from stayline.operators.components import connected_components
from stayline.operators.duplicates import find_duplicate_rows
from stayline.operators.skew import salted_join
from stayline.sources.scratch import materialize


def link_accounts(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return every customer with their group's lowest id, size and number of churned members.

    Avoids a pairwise self-join by mapping each customer to the lowest id (the anchor) for their
    email and for their phone. Only customers who share both can add an edge between two anchors.
    """
    anchors = materialize(_find_shared_contacts(customers), "contact-anchors")
    edges = anchors.select(col("anchor").alias("a"), col("other_anchor").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    linked = salted_join(
        anchors, components, ["anchor"], "left", row_id=["customer_id"]
    ).select("customer_id", coalesce("component", "anchor").alias("component"))
    members = materialize(
        with_contract_totals(customers, subscriptions)
        .join(linked, "customer_id", "left")
        .withColumn("group", coalesce("component", "customer_id"))
        .select("customer_id", "has_churned", "group"),
        "group-members",
    )
    group_stats = members.groupBy("group").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("has_churned").alias("churned_in_group"),
    )
    joined = salted_join(
        members, group_stats, ["group"], "inner", row_id=["customer_id"]
    )
    return joined.select("customer_id", "group_id", "group_size", "churned_in_group")


def _find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return customers who share an email or phone, with the lowest id for each shared contact."""
    keys = posexplode(array(email_key("email"), phone_key("phone"))).alias(
        "kind", "contact"
    )
    return (
        find_duplicate_rows(
            customers.select("customer_id", keys), ["kind", "contact"], "customer_id"
        )
        .groupBy("customer_id")
        .agg(F.min("first_id").alias("anchor"), F.max("first_id").alias("other_anchor"))
    )
