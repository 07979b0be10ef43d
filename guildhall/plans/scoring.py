"""Batch scoring jobs that apply saved models to the current warehouse without retraining."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, date_add

from guildhall.analytics.customers import compute_rfm_metrics
from guildhall.functions.orders import has_created_date, is_open
from guildhall.learning import churn, lead_time, product_types, segments
from guildhall.learning.store import ModelStore
from guildhall.warehouse.star import StarSchema


def expected_completions(
    spark: SparkSession, warehouse_dir: str, models_dir: str
) -> DataFrame:
    """Predict the completion date of each open order."""
    open_orders_df = (
        StarSchema.read(spark, warehouse_dir)
        .priced_orders()
        .filter(is_open() & has_created_date())
    )
    completion_date = date_add("order_created_date", ceil("predicted_days").cast("int"))
    predictions_df = lead_time.predict(ModelStore(spark, models_dir), open_orders_df)
    return predictions_df.select(
        "order_id", completion_date.alias("expected_completion_date")
    )


def customer_outlook(
    spark: SparkSession, warehouse_dir: str, models_dir: str, as_of: date
) -> DataFrame:
    """Predict each purchasing customer's segment and churn probability at the end of ``as_of``."""
    star = StarSchema.read(spark, warehouse_dir)
    model_store = ModelStore(spark, models_dir)
    churn_df = churn.predict(
        model_store,
        churn.build_customer_histories(star.orders, as_of + timedelta(days=1)),
    )
    segments_df = segments.predict(model_store, compute_rfm_metrics(star, as_of))
    predictions_df = churn_df.join(segments_df, "customer_id", "left")
    return predictions_df.select("customer_id", "segment", "churn_probability")


def doubtful_product_types(
    spark: SparkSession, warehouse_dir: str, models_dir: str
) -> DataFrame:
    """Return products whose type is null or differs from the one predicted from text and price."""
    products_df = StarSchema.read(spark, warehouse_dir).products
    return (
        product_types.predict(ModelStore(spark, models_dir), products_df)
        .filter(~col("product_type").eqNullSafe(col("predicted_type")))
        .select("product_id", "product_name", "product_type", "predicted_type")
    )
