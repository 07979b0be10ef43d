"""Recommendations of craftsmen a customer has not ordered from yet.

Implicit ALS (Hu, Koren and Volinsky, ICDM 2008) learns a factor vector for each craftsman from all
customer-craftsman interactions, and k-means groups the vectors into clusters (the ``school``
column) with similar customers. A craftsman's score is their customer count multiplied by the
customer's affinity for their cluster (the ``leaning`` column).

The ranking within a cluster is therefore the same for every customer, and only its top entries
need scoring. The top-k results are exact, and the cost scales with the number of interactions
rather than with the cross join of customers and craftsmen.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    transform,
)

from guildhall.learning.clusters import fit_centroids, nearest_centroid
from guildhall.learning.store import ModelStore
from guildhall.operators.joins import spread
from guildhall.operators.ordering import with_row_numbers
from guildhall.schemas import FACT
from guildhall.session import run_in_parallel
from guildhall.sources.parquet import read_table
from guildhall.storage.scratch import materialize, materialize_with_metrics

SUGGESTIONS_TABLE = "craftsman_suggestions"
NUM_CLUSTERS = 16
ALS_SETTINGS = {"rank": 12, "maxIter": 6, "regParam": 0.3, "alpha": 10.0, "seed": 0}
# Smoothing prior: pseudo-interactions per customer that follow the global distribution.
PRIOR_INTERACTIONS = 10
INTERACTIONS_PER_BLOCK = 5_000_000
# The top ranks are hot keys that nearly every customer joins to, so broadcast rather than shuffle.
BROADCAST_RANKS = 1000
_RANKS_PER_ROW = 10_000
_INTERACTION_KEY = ["customer_id", "craftsman_id"]


class CraftsmanRecommender:
    """Builds recommendations from distinct customer-craftsman interactions."""

    def __init__(self, orders: DataFrame):
        self.ties, metrics = materialize_with_metrics(
            orders.select(_INTERACTION_KEY).distinct(), ties=count("*")
        )
        self._tie_count = metrics["ties"]
        popularity = self.ties.groupBy("craftsman_id").agg(
            count("*").alias("customers")
        )
        craftsmen_per_customer = self.ties.groupBy("customer_id").agg(
            count("*").alias("known")
        )
        self.craftsmen, self.customers = run_in_parallel(
            orders.sparkSession,
            lambda: with_row_numbers(
                popularity, [desc("customers"), "craftsman_id"], "rank"
            ),
            lambda: with_row_numbers(craftsmen_per_customer, ["customer_id"], "number"),
        )

    def suggestions(self, places: int, schools: int = NUM_CLUSTERS) -> DataFrame:
        """Return each customer's top unseen craftsmen, with their ``place`` and ``score``."""
        candidates = self._popular(places)
        if self._tie_count:
            members = self._school_members(schools)
            affinities = (
                self.ties.join(members, "craftsman_id")
                .groupBy("customer_id", "school")
                .agg(count("*").alias("known"), F.sum(1 / col("share")).alias("lift"))
                .withColumn("leaning", 1 + col("lift") / PRIOR_INTERACTIONS)
            )
            candidates = candidates.union(
                _get_popular_candidates(materialize(affinities), members, places)
            )
        return self._best(
            candidates.groupBy(_INTERACTION_KEY).agg(F.max("score").alias("score")),
            places,
        )

    def baseline(self, places: int) -> DataFrame:
        """Return baseline recommendations ranked by popularity only."""
        return self._best(self._popular(places), places)

    def discoveries(self, test_orders: DataFrame) -> DataFrame:
        """Return new interactions in the test set, excluding cold-start customers and craftsmen."""
        new_interactions = (
            test_orders.select(_INTERACTION_KEY)
            .distinct()
            .join(self.ties, _INTERACTION_KEY, "anti")
        )
        return new_interactions.join(self.craftsmen, "craftsman_id", "semi").join(
            self.customers, "customer_id", "semi"
        )

    def _school_members(self, schools: int) -> DataFrame:
        """Cluster craftsmen by their normalized ALS factors.

        Returns each craftsman's cluster (``school``), their ``rank`` within it, and the cluster's
        ``share`` of all interactions.
        """
        indexed = self.ties.join(self.craftsmen, "craftsman_id")
        indexed = indexed.join(self.customers, "customer_id")
        als = ALS(userCol="number", itemCol="rank", implicitPrefs=True, **ALS_SETTINGS)
        als.setNumBlocks(self._tie_count // INTERACTIONS_PER_BLOCK + 2)
        factors = als.fit(indexed.withColumn("rating", lit(1.0))).itemFactors
        norm = sqrt(aggregate("features", lit(1e-30), lambda acc, x: acc + x * x))
        unit_vector = transform("features", lambda x: x / norm).alias("direction")
        embeddings = factors.select(col("id").alias("rank"), unit_vector)
        embeddings = materialize(self.craftsmen.join(embeddings, "rank"))
        centroids = fit_centroids(
            embeddings, col("direction"), col("customers"), schools
        )
        cluster_id = nearest_centroid(col("direction"), centroids)
        clustered = embeddings.withColumn("school", cluster_id).drop("direction")

        members = with_row_numbers(clustered, ["school", "rank"], "position")
        cluster_stats = members.groupBy("school").agg(
            F.min("position").alias("first"),
            (F.sum("customers") / self._tie_count).alias("share"),
        )
        ranked = members.join(broadcast(cluster_stats), "school")
        return materialize(
            ranked.withColumn("rank", col("position") - col("first") + 1)
        )

    def _popular(self, places: int) -> DataFrame:
        affinities = self.customers.withColumns({"school": lit(0), "leaning": lit(1.0)})
        return _get_popular_candidates(
            affinities, self.craftsmen.withColumn("school", lit(0)), places
        )

    def _best(self, candidates: DataFrame, places: int) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy(
            desc("score"), "craftsman_id"
        )
        return (
            candidates.join(self.ties, _INTERACTION_KEY, "anti")
            .withColumn("place", row_number().over(window))
            .filter(col("place") <= places)
            .select("customer_id", "place", "craftsman_id", "score")
        )


def _get_popular_candidates(
    affinities: DataFrame, members: DataFrame, places: int
) -> DataFrame:
    """Score the most popular craftsmen for each customer and cluster in ``affinities``.

    Takes the top ``known + places`` so that enough remain after excluding already-seen craftsmen.
    """
    max_rank = col("known") + places
    start = col("start")
    join_keys = ["school", "rank"]
    chunk_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))
    ranks = sequence(start, least(start + _RANKS_PER_ROW - 1, max_rank))
    chunks = spread(affinities.withColumn("start", explode(chunk_starts)))
    candidate_ranks = chunks.withColumn("rank", explode(ranks))
    is_hot_key = col("rank") <= BROADCAST_RANKS
    candidates = candidate_ranks.join(
        broadcast(members.filter(is_hot_key)), join_keys
    ).unionByName(candidate_ranks.filter(~is_hot_key).join(members, join_keys))
    return candidates.select(
        *_INTERACTION_KEY, F.round(col("customers") * col("leaning"), 6).alias("score")
    )


def recommend_craftsmen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2024, 7, 1),
    places: int = 10,
    schools: int = NUM_CLUSTERS,
) -> DataFrame:
    """Train on orders created before the cut-off and publish craftsman recommendations.

    Records the hit count (customers who later ordered from a recommended craftsman) for the model
    and for a popularity baseline.
    """
    store = ModelStore(spark, output_dir)
    orders = read_table(spark, data_dir, FACT)
    is_train = col("order_created_date") < cut_off
    recommender = CraftsmanRecommender(orders.filter(is_train))
    recommendations, test_interactions = run_in_parallel(
        spark,
        lambda: store.save(SUGGESTIONS_TABLE, recommender.suggestions(places, schools)),
        lambda: materialize(recommender.discoveries(orders.filter(~is_train))),
    )
    metric_dfs = {
        "test_customers": test_interactions,
        "hits": recommendations.join(test_interactions, _INTERACTION_KEY),
        "baseline_hits": recommender.baseline(places).join(
            test_interactions, _INTERACTION_KEY
        ),
    }
    count_tasks = (
        df.select("customer_id").distinct().count for df in metric_dfs.values()
    )
    store.report(
        SUGGESTIONS_TABLE, **dict(zip(metric_dfs, run_in_parallel(spark, *count_tasks)))
    )
    return recommendations
