"""Exact nearest neighbours by Jaccard similarity, for skewed set memberships.

Overlaps are counted with a self-join on member, which grows quadratically for hubs (members of very
many sets). All hubs are therefore excluded from the join, however many there are. Instead, each
set stores an array of its hubs, and a pair's shared hubs are the intersection of the two arrays.

This misses only pairs that share nothing but hubs. For those, a smaller set is always more similar
at a given overlap, so only the few smallest sets per hub array need to be considered as candidates.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from guildhall.operators.joins import (
    join_in_blocks,
    join_aggregate,
    spread,
    with_group_aggregates,
)
from guildhall.storage.scratch import materialize_with_metrics

# Co-occurrence rows generated or aggregated per task; this many take a few hundred megabytes.
TASK_MEETINGS = 3_000_000


def nearest_by_overlap(
    memberships: DataFrame, neighbours: int, min_shared: int, hub_sets: int = 1000
) -> DataFrame:
    """Find the most similar ``other`` sets for each ``set`` in the ``set``-``member`` rows.

    Returns ``set``, ``place``, ``other``, ``shared`` and ``similarity`` for pairs with at least
    ``min_shared`` members in common; ties go to the smaller id. Members of more than ``hub_sets``
    sets are treated as hubs, which affects performance but never the result.
    """
    distinct_df = memberships.select("set", "member").distinct()
    is_hub = col("width") > hub_sets
    memberships, membership_metrics = materialize_with_metrics(
        spread(with_group_aggregates(distinct_df, "member", "set", width=count("*"))),
        meetings=F.sum(when(~is_hub, (col("width") - 1) / 2)),
    )
    hubs_by_frequency = sort_array(
        collect_list(when(is_hub, struct("width", "member"))), False
    )
    hubs = hubs_by_frequency.member.alias("hubs")
    profiles_df, profile_metrics = materialize_with_metrics(
        memberships.groupBy("set").agg(count("*").alias("size"), hubs),
        most_hubs=F.max(size("hubs")),
    )
    max_hubs = profile_metrics["most_hubs"] or 0

    # Spark sizes tasks by their input memberships, not by the far more numerous co-occurrences.
    # Few pairs repeat within a task, so repartition them before any aggregation.
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * ceil(
        (membership_metrics["meetings"] or 1) / (parallelism * TASK_MEETINGS)
    )
    non_hub_df = memberships.filter(~is_hub).select("set", "member")
    cooccurrences_df = _meetings(non_hub_df.repartition(num_partitions, "member"))
    if max_hubs >= min_shared:
        cooccurrences_df = cooccurrences_df.union(
            _hub_only_pairs(profiles_df, neighbours, min_shared)
        )
    pairs_df = (
        cooccurrences_df.repartition(num_partitions, "set", "other")
        .groupBy("set", "other")
        .agg(F.sum("met").alias("met"))
        .filter(col("met") + max_hubs >= min_shared)
        .join(profiles_df, "set")
        .join(profiles_df.toDF("other", "other_size", "other_hubs"), "other")
        .withColumn("shared", col("met") + size(_shared_hubs()))
        .filter(col("shared") >= min_shared)
    )

    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    symmetric_pairs = array(
        struct("set", "other"),
        struct(col("other").alias("set"), col("set").alias("other")),
    )
    rank_window = Window.partitionBy("set").orderBy(desc("similarity"), "other")
    return (
        pairs_df.select(
            inline(symmetric_pairs), "shared", similarity.alias("similarity")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= neighbours)
        .select("set", "place", "other", "shared", "similarity")
    )


def _shared_hubs() -> Column:
    return array_intersect("hubs", "other_hubs")


def _meetings(memberships: DataFrame) -> DataFrame:
    """Return one co-occurrence row per non-hub member shared by two sets, smaller id first."""
    return (
        memberships.join(memberships.toDF("other", "member"), "member")
        .filter(col("set") < col("other"))
        .select("set", "other", lit(1).alias("met"))
    )


def _hub_only_pairs(
    profiles_df: DataFrame, neighbours: int, min_shared: int
) -> DataFrame:
    """Return pairs that could be neighbours on shared hubs alone, with co-occurrence count 0."""

    def get_smallest_sets(df: DataFrame, *group: str | Column) -> DataFrame:
        # Keep one extra candidate, since a set may be matched with itself.
        rank = row_number().over(
            Window.partitionBy(*group).orderBy("other_size", "other")
        )
        return (
            df.withColumn("rank", rank)
            .filter(col("rank") <= neighbours + 1)
            .drop("rank")
        )

    def explode_rare_hubs(df: DataFrame, hubs_column: str) -> DataFrame:
        # Arrays with enough hubs in common share one beyond their ``min_shared - 1`` most frequent.
        return df.withColumn(
            "hub", explode(F.slice(hubs_column, min_shared, size(hubs_column)))
        )

    eligible_df = profiles_df.filter(size("hubs") >= min_shared)
    representatives_df = get_smallest_sets(
        eligible_df.toDF("other", "other_size", "other_hubs"), "other_hubs"
    )
    probes_df = explode_rare_hubs(eligible_df.select("hubs").distinct(), "hubs")
    candidates_df = (
        join_in_blocks(
            probes_df, explode_rare_hubs(representatives_df, "other_hubs"), ["hub"]
        )
        .filter(col("hub") == get(_shared_hubs(), min_shared - 1))
        .select("hubs", "other", "other_size", size(_shared_hubs()).alias("shared"))
    )
    return (
        join_aggregate(
            eligible_df, get_smallest_sets(candidates_df, "hubs", "shared"), "hubs"
        )
        .filter(col("set") != col("other"))
        .select(least("set", "other"), greatest("set", "other"), lit(0))
    )
