"""Fraud patterns in the user-merchant graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull

from swipewatch.functions.clock import day_number
from swipewatch.functions.flags import is_true, zero_if_null
from swipewatch.functions.money import amount_in_cents, cents_to_units
from swipewatch.operators.graph import BipartiteGraph, connected_components
from swipewatch.operators.joins import lookup_join
from swipewatch.operators.skew import find_hot_keys
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize, materialize_with_stats

RISK_RESTART_PROBABILITY = 0.15
RISK_ITERATIONS = 10


def _build_user_merchant_graph(payments: DataFrame) -> BipartiteGraph:
    return BipartiteGraph(
        payments.filter(isnotnull("merchant")).select(
            col("user_id").alias("user"), "merchant"
        )
    )


def fraud_rings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group defrauded users into rings, linked by confirmed fraud at the same merchant on the same day.

    Each victim of an incident gets an edge to one anchor victim, which connects them without enumerating all pairs.
    """
    confirmed = read_input(spark, inputs, "transactions_by_user").filter(
        "is_confirmed_fraud"
    )
    losses = confirmed.groupBy("user_id", "merchant", day_number().alias("day")).agg(
        F.sum(amount_in_cents()).alias("cents")
    )
    losses, stats = materialize_with_stats(losses, rows=count("*"))

    incident_keys = ["merchant", "day"]
    merchant_losses = losses.filter(isnotnull("merchant"))
    anchors = merchant_losses.groupBy(*incident_keys).agg(
        F.min("user_id").alias("anchor")
    )
    edges = lookup_join(
        merchant_losses,
        anchors,
        incident_keys,
        "inner",
        hot=find_hot_keys(merchant_losses, incident_keys, stats["rows"]),
    )
    components = connected_components(
        edges.select("user_id", "anchor")
    ).withColumnRenamed("node", "user_id")

    victims = (
        losses.groupBy("user_id")
        .agg(F.sum("cents").alias("cents"))
        .join(components, "user_id", "left")
    )
    members = materialize(
        victims.select("user_id", "cents", coalesce("root", "user_id").alias("ring_id"))
    )
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"),
        cents_to_units(zero_if_null(F.sum("cents"))).alias("ring_amount"),
    )
    enriched = lookup_join(
        members,
        rings,
        ["ring_id"],
        hot=find_hot_keys(members, ["ring_id"], stats["rows"]),
    )
    return enriched.select("user_id", *rings.columns)


def fraud_risk_propagation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Propagate risk from confirmed victims through shared merchants to rank exposed users and merchants."""
    history = read_input(spark, inputs, "transactions_by_user")
    users = history.groupBy(col("user_id").alias("user")).agg(
        is_true(bool_or("is_confirmed_fraud")).cast("double").alias("prior"),
        count("merchant").alias("visits"),
    )
    priors = users.filter("visits > 0").drop("visits")
    return (
        _build_user_merchant_graph(history)
        .diffuse(priors, RISK_RESTART_PROBABILITY, RISK_ITERATIONS)
        .withColumnRenamed("value", "risk")
    )


def flagged_dense_core(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute k-core numbers for users and merchants in the graph of flagged payments to detect collusion."""
    return _build_user_merchant_graph(
        read_input(spark, inputs, "transactions_by_user").filter("is_flagged_fraud")
    ).core_numbers()
