"""Fraud analysis on the shared-identifier graph and the customer-merchant payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    trim,
    when,
)

from tillwater.functions.payments import all_not_null, is_fraudulent
from tillwater.models.staging import payments
from tillwater.operators.graph import connected_components, find_nearest_sources
from tillwater.operators.joins import lookup_join
from tillwater.operators.pagerank import bipartite_pagerank
from tillwater.sources.scratch import materialize

# Identifiers shared by more customers than this are treated as gateways or placeholders and ignored.
MAX_CUSTOMERS_PER_IDENTIFIER = 10

# PageRank damping factor: the fraction of a score propagated per iteration. The rest returns to the seed nodes.
DAMPING = 0.85


def find_shared_identifiers(
    raw_df: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Return edges from customers (``node``) to emails and IPs (``link``) used by 2 to ``max_customers`` customers."""
    identifiers = {
        "email:": lower(trim("customer_email")),
        "address:": col("ip_address"),
    }
    links = array(
        *[
            when(value != "", concat(lit(prefix), value))
            for prefix, value in identifiers.items()
        ]
    )
    edges_df = materialize(
        _get_valid_customer_rows(raw_df)
        .select("node", explode(links).alias("link"))
        .dropna()
        .distinct()
    )
    shared_links_df = (
        edges_df.groupBy("link").count().filter(col("count").between(2, max_customers))
    )
    return materialize(
        lookup_join(edges_df, shared_links_df.select("link"), ["link"], "semi")
    )


def find_customer_components(raw_df: DataFrame) -> DataFrame:
    """Return each customer's connected component by shared identifiers, with its size and fraud customer count."""
    members_df = materialize(
        _build_customer_nodes(raw_df)
        .join(connected_components(find_shared_identifiers(raw_df)), "node", "left")
        .select(
            col("node").alias("customer_id"),
            coalesce("component", "node").alias("group_id"),
            "has_fraud",
        )
    )
    group_stats_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), count_if("has_fraud").alias("fraud_customers")
    )
    return lookup_join(
        members_df.drop("has_fraud"), group_stats_df, ["group_id"], "inner"
    )


def compute_distance_to_fraud(raw_df: DataFrame) -> DataFrame:
    """Count the shared-identifier hops from each customer to the nearest customer with a fraud history."""
    customers_df = materialize(_build_customer_nodes(raw_df))
    nearest_fraud_df = find_nearest_sources(
        find_shared_identifiers(raw_df), customers_df.filter("has_fraud")
    )
    return customers_df.join(nearest_fraud_df, "node", "left").select(
        col("node").alias("customer_id"),
        "hops",
        col("source").alias("nearest_fraud_customer"),
    )


def propagate_risk(raw_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Run personalised PageRank on the customer-merchant graph, seeded with each customer's share of all fraud."""
    edge_cols = ["customer_id", "merchant_name"]
    edges_df = (
        payments(raw_df, *edge_cols, "is_fraud", where=all_not_null(*edge_cols))
        .groupBy(*edge_cols)
        .agg(count("*").alias("weight"), count_if(is_fraudulent()).alias("seed"))
    )
    customers_df, merchants_df = bipartite_pagerank(
        edges_df, *edge_cols, iterations, DAMPING
    )
    nodes_df = customers_df.select(lit("customer"), "*").union(
        merchants_df.select(lit("merchant"), "*")
    )
    return nodes_df.toDF("node_type", "node_id", "score")


def _get_valid_customer_rows(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(
        col("is_valid") & col("customer_id").isNotNull()
    ).withColumnRenamed("customer_id", "node")


def _build_customer_nodes(raw_df: DataFrame) -> DataFrame:
    return (
        _get_valid_customer_rows(raw_df)
        .groupBy("node")
        .agg(bool_or(is_fraudulent()).alias("has_fraud"))
    )
