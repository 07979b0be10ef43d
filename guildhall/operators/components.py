"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects its lowest-ranked neighbour and is labelled with the
lowest-ranked node in that neighbour's closed neighbourhood. Nodes with the same label are merged,
so a star contracts in one step. Ranks are re-randomised each time, so every iteration removes a
constant fraction of the nodes, and even a long chain needs only O(log n) iterations on a shrinking
graph. No step collects a whole component in one task.
"""

from itertools import count, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from guildhall.operators.joins import join_aggregate
from guildhall.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``left``-``right`` edges to a representative node, ``component``."""
    edges = materialize(edges)
    label_history = []
    for iteration in count():
        label_history.append(materialize(_names(edges, iteration)))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, label_history[-1]), links=F.count("*")
        )
        if not metrics["links"]:
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        next_labels = components.toDF("component", "later")
        components = labels.join(next_labels, "component", "left").select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _names(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: str) -> Column:
        return xxhash64(node, lit(iteration))

    directions = permutations(("left", "right"))
    directed = [
        struct(col(a).alias("node"), col(b).alias("via")) for a, b in directions
    ]
    min_neighbours = (
        edges.select(inline(array(*directed)))
        .groupBy("node")
        .agg(min_by("via", rank("via")).alias("via"))
    )
    label = when(rank("node") < rank("via"), col("node")).otherwise(col("via"))
    neighbour_labels = min_neighbours.select(
        col("node").alias("via"), label.alias("component")
    )
    return join_aggregate(min_neighbours, neighbour_labels, "via").select(
        "node", "component"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("left", "a"), "left")
        .join(labels.toDF("right", "b"), "right")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
        .distinct()
    )
