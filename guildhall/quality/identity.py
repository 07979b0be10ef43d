"""Identity resolution for duplicate customers in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from guildhall.functions.text import normalize_email, null_if_empty
from guildhall.operators.components import connected_components
from guildhall.operators.joins import join_in_blocks, join_aggregate
from guildhall.operators.near_texts import find_similar_texts
from guildhall.schemas import CUSTOMER
from guildhall.sources.parquet import read_table
from guildhall.storage.scratch import materialize
from guildhall.storage.table import publish


def customer_lookalike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer pairs with the same birthday and names within an edit distance of two."""
    customers = (
        read_table(spark, data_dir, CUSTOMER.table)
        .select(
            col("customer_birthday").alias("block"),
            null_if_empty("customer_name").alias("text"),
            "customer_id",
            "customer_email",
        )
        .dropna(subset=["block", "text"])
    )
    same_email = coalesce(col("one_email") == col("other_email"), lit(False))
    left_customers = customers.toDF("block", "left", "one", "one_email")
    right_customers = customers.toDF("block", "right", "other", "other_email")
    name_matches = find_similar_texts(customers).join(left_customers, ["block", "left"])
    return (
        join_in_blocks(name_matches, right_customers, ["block", "right"])
        .filter((col("distance") > 0) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
            "distance",
            same_email.alias("same_email"),
        )
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the smallest id with the same email, or the same name and birthday.

    This connects all customers sharing a match key with one edge each instead of one per pair.
    """
    birthday = col("customer_birthday")
    name = when(birthday.isNotNull(), null_if_empty("customer_name"))
    keys = array(
        struct(
            normalize_email("customer_email").alias("text"),
            lit(None).cast("date").alias("day"),
        ),
        struct(name.alias("text"), birthday.alias("day")),
    )
    key_rows = customers.select(
        col("customer_id").alias("right"), explode(keys).alias("trait")
    )
    key_rows = key_rows.filter(isnotnull("trait.text"))
    shared_keys = (
        key_rows.groupBy("trait")
        .agg(F.min("right").alias("left"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_aggregate(key_rows, shared_keys, "trait").select("left", "right")
    return edges.filter(col("left") != col("right"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer's cluster id (the cluster's smallest customer id) and cluster size."""
    nodes = materialize(connected_components(_build_identity_edges(customers)))
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    members = join_aggregate(nodes, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("smallest", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish clusters of customers matched transitively on email, or on name and birthday."""
    clusters = identity_clusters(read_table(spark, data_dir, CUSTOMER.table))
    return publish(clusters, "customer_clusters", output_dir)
