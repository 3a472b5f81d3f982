"""Buyer identity resolution: e-mails linked through shared delivery addresses.

Every clean row with an e-mail and a complete address links the normalized
e-mail to the address. E-mails connected by a chain of links form one buyer,
named by its smallest e-mail. The clusters are the connected components of the
bipartite e-mail/address graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.keys import surrogate_key
from tallyhall.operators.components import connected_components
from tallyhall.schema import ADDRESS_COLUMNS


def normalized_email(col: str = "email") -> Column:
    """E-mail trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def _edges_and_nodes(silver: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = silver.where(F.col("email").isNotNull()).withColumn("email_n", normalized_email())
    nodes = rows.select("email_n").distinct()
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ADDRESS_COLUMNS])
    edges = rows.where(complete).select("email_n", surrogate_key(*ADDRESS_COLUMNS).alias("addr")).distinct()
    return rows, nodes, edges


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each e-mail node with the smallest e-mail of its component.

    ``nodes``: column ``email_n``. ``edges``: columns ``email_n``, ``addr``.
    Returns ``email_n, label``. Addresses sort after all e-mails, so an e-mail
    always names the component.
    """
    links = edges.select(F.concat(F.lit("a"), "email_n").alias("email"), F.concat(F.lit("b"), "addr").alias("address"))
    found = connected_components(links).where(F.col("node").startswith("a"))
    labels = found.select(F.expr("substring(node, 2)").alias("email_n"), F.expr("substring(component, 2)").alias("_label"))
    return nodes.join(labels, "email_n", "left").select("email_n", F.coalesce("_label", "email_n").alias("label"))


def identity_clusters(silver: DataFrame) -> DataFrame:
    """Per normalized e-mail: its cluster id and the cluster's e-mail, address and name counts."""
    rows, nodes, edges = _edges_and_nodes(silver)
    labels = connected_labels(nodes, edges)
    emails = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_emails"))
    addrs = edges.join(labels, "email_n").groupBy("label").agg(F.count_distinct("addr").alias("cluster_addresses"))
    names = (
        rows.where(F.col("customer_name").isNotNull())
        .select("email_n", "customer_name")
        .distinct()
        .join(labels, "email_n")
        .groupBy("label")
        .agg(F.count_distinct("customer_name").alias("cluster_names"))
    )
    return (
        labels.join(emails, "label")
        .join(addrs, "label", "left")
        .join(names, "label", "left")
        .select(
            F.col("email_n").alias("email"),
            F.col("label").alias("cluster_id"),
            F.col("cluster_emails").cast("bigint"),
            F.coalesce("cluster_addresses", F.lit(0)).cast("bigint").alias("cluster_addresses"),
            F.coalesce("cluster_names", F.lit(0)).cast("bigint").alias("cluster_names"),
        )
    )


def metrics_by_identity(silver: DataFrame) -> DataFrame:
    """Customer metrics per resolved buyer (cluster of linked e-mails)."""
    rows, nodes, edges = _edges_and_nodes(silver)
    labels = connected_labels(nodes, edges)
    return (
        rows.join(labels, "email_n")
        .groupBy(F.col("label").alias("cluster_id"))
        .agg(
            F.count_distinct("customer_name").alias("names"),
            F.count_distinct("transaction_id").alias("total_purchases"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
            F.sum("quantity").cast("bigint").alias("total_items_bought"),
            F.min("transaction_date").alias("first_purchase_date"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
    )
