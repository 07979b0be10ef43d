"""Customer churn prediction with logistic regression.

The model is trained on a snapshot taken one churn horizon before the cut-off, so all labels are
known by the cut-off and no data from that date onward leaks into features or labels.
"""

from datetime import date, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, exp, lit, log1p, when
from pyspark.sql.types import StructType

from guildhall.learning.store import ModelStore
from guildhall.schemas import DOUBLE, FACT, TEXT, required
from guildhall.sources.parquet import read_table
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import materialize_with_metrics

MODEL = "churn_model"
# A customer has churned if they place no orders for six months.
CHURN_HORIZON = timedelta(days=183)
_WEIGHTS_SCHEMA = StructType(required(feature=TEXT, weight=DOUBLE))


def build_customer_histories(orders: DataFrame, cut_off: date) -> DataFrame:
    """Aggregate each customer's order history before ``cut_off``.

    The ``churned`` label is true if they placed no orders in the churn horizon starting that day.
    """
    age_days = datediff(lit(cut_off), "order_created_date")
    return (
        orders.filter(col("order_created_date") < cut_off + CHURN_HORIZON)
        .groupBy("customer_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(age_days > 0).alias("orders"),
            count_if(age_days.between(1, 90)).alias("orders_in_quarter"),
            count_if(age_days.between(1, 365)).alias("orders_in_year"),
            (F.min(age_days) > 0).alias("churned"),
        )
        .filter(col("orders") > 0)
    )


def _build_features() -> dict[str, Column]:
    count_cols = [
        "recency_days",
        "tenure_days",
        "orders",
        "orders_in_quarter",
        "orders_in_year",
    ]
    daily_rate = col("orders") / (col("tenure_days") - col("recency_days") + 30)
    return {name: log1p(name) for name in count_cols} | {
        "orders_overdue": log1p(daily_rate * col("recency_days"))
    }


def _materialize_with_class_counts(df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    churned = col("churned")
    return materialize_with_metrics(
        df, churned=count_if(churned), stayed=count_if(~churned)
    )


def train(store: ModelStore, orders: DataFrame, cut_off: date) -> None:
    """Train the churn model on orders created before ``cut_off`` and save its weights."""
    features = _build_features()
    train_df, class_counts = _materialize_with_class_counts(
        build_customer_histories(orders, cut_off - CHURN_HORIZON)
    )
    if all(class_counts.values()):
        vectors = train_df.select(
            array_to_vector(array(*features.values())).alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, tol=1e-4, family="binomial").fit(
            vectors
        )
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    else:
        weights = {
            "intercept": log(
                (class_counts["churned"] + 1) / (class_counts["stayed"] + 1)
            )
        }
    rows = [{"feature": name, "weight": weight} for name, weight in weights.items()]
    store.save(MODEL, create_dataframe(store.spark, rows, _WEIGHTS_SCHEMA).coalesce(1))


def predict(store: ModelStore, customers: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the output of ``build_customer_histories``."""
    features = _build_features() | {"intercept": lit(1)}
    log_odds = sum(
        features[name] * weight for name, weight in store.load(MODEL).collect()
    )
    return customers.withColumn("churn_probability", 1 / (1 + exp(-log_odds)))


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2024, 6, 1),
) -> DataFrame:
    """Backtest churn scores at a past cut-off against actual churn over the next six months.

    Records the area under the ROC curve.
    """
    store = ModelStore(spark, output_dir)
    orders = read_table(spark, data_dir, FACT)
    train(store, orders, cut_off)
    scores, class_counts = _materialize_with_class_counts(
        predict(store, build_customer_histories(orders, cut_off)).select(
            "customer_id", "recency_days", "churned", "churn_probability"
        )
    )
    auc = None
    if all(class_counts.values()):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
        auc = evaluator.evaluate(
            scores.withColumn("label", col("churned").cast("double"))
        )
    store.report(MODEL, **class_counts, area_under_roc=auc)
    return scores
