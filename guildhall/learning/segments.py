"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)
from pyspark.sql.types import IntegerType, StructType

from guildhall import defaults
from guildhall.analytics.customers import compute_rfm_metrics
from guildhall.learning.clusters import fit_centroids
from guildhall.learning.store import ModelStore
from guildhall.schemas import DOUBLE, TEXT, required
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import StarSchema

MODEL = "segment_model"
FEATURES = ("spend", "orders", "recency_days")
_CENTROIDS_SCHEMA = StructType(
    required(
        segment=IntegerType(),
        feature=TEXT,
        mean=DOUBLE,
        deviation=DOUBLE,
        centre=DOUBLE,
    )
)


def _log_transform(feature: str) -> Column:
    return log1p(greatest(feature, lit(0)))


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (_log_transform(feature) - mean) / stddev if stddev else lit(0.0)


def train(store: ModelStore, customers: DataFrame, segments: int) -> None:
    """Fit and save the feature scaling and centroids. Segments are numbered by ascending spend."""
    stat_exprs = (struct(avg(x), stddev_pop(x)) for x in map(_log_transform, FEATURES))
    feature_stats = customers.agg(*stat_exprs).first()
    scaled_cols = [
        _standardize(feature, *stats) for feature, stats in zip(FEATURES, feature_stats)
    ]
    centroids = fit_centroids(customers, array(*scaled_cols), lit(1), segments)
    rows = [
        dict(zip(_CENTROIDS_SCHEMA.names, (segment, feature, *stats, coordinate)))
        for segment, centroid in enumerate(centroids)
        for feature, stats, coordinate in zip(FEATURES, feature_stats, centroid)
    ]
    store.save(
        MODEL, create_dataframe(store.spark, rows, _CENTROIDS_SCHEMA).coalesce(1)
    )


def predict(store: ModelStore, customers: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid, or 0 if the training set was empty."""
    distances = {0: lit(0.0)}
    for segment, feature, mean, stddev, coordinate in sorted(
        store.load(MODEL).collect()
    ):
        diff = _standardize(feature, mean, stddev) - coordinate
        distances[segment] = distances.get(segment, 0) + diff**2
    candidates = [
        struct(distance.alias("distance"), lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    return customers.withColumn("segment", array_min(array(*candidates))["segment"])


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, and assign each one to a segment."""
    store = ModelStore(spark, output_dir)
    customers = materialize(
        compute_rfm_metrics(StarSchema.read(spark, data_dir), as_of)
    )
    train(store, customers, segments)
    return predict(store, customers)
