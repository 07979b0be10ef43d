"""Product type classification using naive Bayes on hashed text and price features."""

from uuid import uuid4

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from guildhall.learning.store import ModelStore
from guildhall.schemas import PRODUCT, TEXT, required
from guildhall.sources.parquet import read_table
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import materialize_with_metrics

MODEL = "product_type_model"
# Number of hash buckets for terms. At this size the model takes about 0.5 MB per product type.
NUM_FEATURES = 1 << 16
# One in every HOLDOUT_FOLDS labelled products is held out to measure accuracy.
HOLDOUT_FOLDS = 5
_INDEX_SCHEMA = StructType(required(types=ArrayType(TEXT), weights_folder=TEXT))


def _words(column: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )


def _with_features(products: DataFrame, num_features: int) -> DataFrame:
    """Add hashed features for name tokens, description tokens and the log2 price bucket.

    Name tokens are prefixed to keep them distinct from description tokens.
    """
    terms = concat(
        transform(_words("product_name"), lambda word: concat(lit("name:"), word)),
        _words("product_description"),
        array(concat_ws(":", lit("price"), floor(log2("product_price")))),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(products.withColumn("terms", terms))


def train(store: ModelStore, products: DataFrame) -> None:
    """Train the classifier on products with a non-null type and save it."""
    labelled = products.filter(isnotnull("product_type"))
    product_types = sorted(labelled.agg(collect_set("product_type")).first()[0])
    weights_dir = f"{MODEL}/weights/{uuid4().hex}"
    if product_types:
        label = array_position(lit(product_types), col("product_type")) - 1
        train_df = _with_features(labelled, NUM_FEATURES).withColumn("label", label)
        NaiveBayes(smoothing=0.03).fit(train_df).save(f"{store.root}/{weights_dir}")
    index_rows = [{"types": product_types, "weights_folder": weights_dir}]
    store.save(MODEL, create_dataframe(store.spark, index_rows, _INDEX_SCHEMA))


def predict(store: ModelStore, products: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if the training set was empty."""
    product_types, weights_dir = store.load(MODEL).first()
    if not product_types:
        return products.withColumn("predicted_type", lit(None).cast(TEXT))
    model = NaiveBayesModel.load(f"{store.root}/{weights_dir}")
    predicted_type = lit(product_types)[col("prediction").cast("int")]
    scored = model.transform(_with_features(products, model.numFeatures))
    return scored.select(*products.columns, predicted_type.alias("predicted_type"))


def classify_product_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every product's type, for imputing missing labels and validating existing ones.

    Records the accuracy on the holdout set (rows whose ``role`` is 'test').
    """
    store = ModelStore(spark, output_dir)
    split = (
        when(isnull("product_type"), "unlabelled")
        .when(col("product_id") % HOLDOUT_FOLDS == 0, "test")
        .otherwise("train")
    )
    products = read_table(spark, data_dir, PRODUCT.table).withColumn("role", split)
    train(store, products.filter(col("role") == "train"))
    is_correct = when(
        col("role") == "test", col("predicted_type") == col("product_type")
    )
    predictions, metrics = materialize_with_metrics(
        predict(store, products).select(
            "product_id", "product_type", "role", "predicted_type"
        ),
        test_products=count(is_correct),
        accuracy=avg(is_correct.cast("int")),
    )
    store.report(MODEL, **metrics)
    return predictions
