"""Similarity and PageRank on the graph of craftsmen linked by shared customers."""

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from guildhall.operators.joins import join_aggregate
from guildhall.operators.overlap import nearest_by_overlap
from guildhall.schemas import FACT
from guildhall.sources.parquet import read_table
from guildhall.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


def similar_craftsmen(
    spark: SparkSession, data_dir: str, neighbours: int = 5, min_shared: int = 3
) -> DataFrame:
    """Find each craftsman's nearest neighbours by exact Jaccard similarity of customer sets."""
    edges = read_table(spark, data_dir, FACT).select("craftsman_id", "customer_id")
    nearest = nearest_by_overlap(edges.toDF("set", "member"), neighbours, min_shared)
    return nearest.toDF(
        "craftsman_id", "place", "other_craftsman_id", "shared_customers", "similarity"
    )


def craftsman_network_rank(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> DataFrame:
    """Compute PageRank for craftsmen, propagating scores through customers by order count.

    The random walk is reversible, so its linear system is symmetric when each craftsman is
    weighted by the inverse of their order count. The conjugate gradient method can therefore
    solve it in far fewer iterations than power iteration. The L1 error of the scores is less than
    ``tolerance``.
    """
    orders = read_table(spark, data_dir, FACT)
    edges = materialize(
        orders.groupBy("craftsman_id", "customer_id").agg(count("*").alias("tie"))
    )
    craftsmen, totals = materialize_with_metrics(
        edges.groupBy("craftsman_id").agg(F.sum("tie").alias("orders")),
        craftsmen=count("*"),
        orders=F.sum("orders"),
    )
    # Order share is the undamped walk's stationary distribution, so it is a good initial guess.
    share = col("orders") / lit(totals["orders"])
    residual = (1 - damping) * (1 / max(totals["craftsmen"], 1) - share)
    state = craftsmen.withColumns(
        {"score": share, "residual": residual, "direction": residual}
    )

    checkpointer = IterationCheckpointer()
    for _ in range(max_passes):
        matvec = col("direction") - damping * col("inflow")
        state, dots = checkpointer.store(
            state.join(_propagate_scores(edges, state), "craftsman_id").withColumn(
                "effect", matvec
            ),
            residual=_weighted_dot_product("residual", "residual"),
            curvature=_weighted_dot_product("direction", "effect"),
            overlap=_weighted_dot_product("residual", "effect"),
            effect=_weighted_dot_product("effect", "effect"),
        )
        if not dots["residual"]:
            break
        step = dots["residual"] / dots["curvature"]
        residual_norm_sq = abs(
            dots["residual"] - 2 * step * dots["overlap"] + step**2 * dots["effect"]
        )
        residual = col("residual") - step * col("effect")
        state = state.select(
            "craftsman_id",
            "orders",
            (col("score") + step * col("direction")).alias("score"),
            residual.alias("residual"),
            (residual + residual_norm_sq / dots["residual"] * col("direction")).alias(
                "direction"
            ),
        )
        if sqrt(residual_norm_sq * totals["orders"]) <= tolerance * (1 - damping):
            break
    else:
        raise ArithmeticError(
            f"the scores aren't within {tolerance} after {max_passes} passes"
        )
    return state.select("craftsman_id", "orders", "score")


def _weighted_dot_product(left: str, right: str) -> Column:
    return F.sum(col(left) * col(right) / col("orders"))


def _propagate_scores(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate ``direction`` one step along the random walk and return each craftsman's inflow.

    Contributions are aggregated per customer first, which avoids generating craftsman pairs.
    """
    outflow = state.select(
        "craftsman_id", (col("direction") / col("orders")).alias("per_order")
    )
    weighted_sum = F.sum(col("tie") * col("per_order"))
    customer_outflow = (
        edges.join(outflow, "craftsman_id")
        .groupBy("customer_id")
        .agg((weighted_sum / F.sum("tie")).alias("per_order"))
    )
    contributions = join_aggregate(edges, customer_outflow, "customer_id")
    return contributions.groupBy("craftsman_id").agg(weighted_sum.alias("inflow"))
