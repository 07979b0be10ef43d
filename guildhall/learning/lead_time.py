"""Order lead time prediction.

Lead time is modelled as a global baseline multiplied by a category factor and a craftsman factor.
In log space each effect is the mean residual of the preceding terms, so training takes only a few
aggregations, and scoring is a join to an effects table that can scale with the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    percentile,
    when,
)

from guildhall.functions.orders import lead_days
from guildhall.learning.store import ModelStore
from guildhall.operators.joins import join_aggregate, union_all
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import StarSchema

MODEL = "lead_time_model"
# Longer lead times are treated as placeholder values or data errors.
MAX_LEAD_DAYS = 365


def _valid_lead_days() -> Column:
    return when(lead_days() <= MAX_LEAD_DAYS, lead_days())


def _category() -> Column:
    return coalesce(lower("product_type"), lit("")).alias("category")


def _smoothed_effect(log_prediction: Column | float) -> Column:
    """Return a group's mean log residual, shrunk towards 0 with a pseudo-count of one order."""
    residual_sum = F.sum(col("count") * (log("days") - log_prediction))
    return (residual_sum / (F.sum("count") + 1)).alias("effect")


def train(store: ModelStore, orders: DataFrame) -> float | None:
    """Train the model on priced orders and save it. Return the median lead time as a baseline."""
    histogram, metrics = materialize_with_metrics(
        orders.filter(_valid_lead_days().isNotNull())
        .groupBy("craftsman_id", _category(), _valid_lead_days().alias("days"))
        .count(),
        pace=F.sum(col("count") * log("days")) / F.sum("count"),
        median=percentile("days", 0.5, col("count")),
    )
    intercept = metrics["pace"] or 0.0
    category_effects = histogram.groupBy("category").agg(_smoothed_effect(intercept))
    craftsman_effects = (
        join_aggregate(histogram, category_effects, "category")
        .groupBy("craftsman_id")
        .agg(_smoothed_effect(intercept + col("effect")))
    )
    global_effect = store.spark.range(1, numPartitions=1).select(
        lit(intercept).alias("effect")
    )
    store.save(MODEL, union_all([global_effect, category_effects, craftsman_effects]))
    return metrics["median"]


def predict(store: ModelStore, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to priced orders. An unseen category or craftsman has no effect."""
    model = store.load(MODEL)
    factors = ["category", "craftsman_id"]
    log_days = lit(
        model.filter(isnull("category") & isnull("craftsman_id")).first().effect
    )
    scored = orders.select("*", _category())
    for factor in factors:
        effects = model.filter(isnotnull(factor)).select(factor, "effect")
        scored = scored.join(effects.toDF(factor, f"{factor}_effect"), factor, "left")
        log_days += coalesce(f"{factor}_effect", lit(0))
    return scored.select(*orders.columns, exp(log_days).alias("predicted_days"))


def predict_lead_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict lead times for orders created on or after the cut-off.

    Trains on orders completed before the cut-off. Records the mean absolute error of the model
    and of a baseline that always predicts the median.
    """
    store = ModelStore(spark, output_dir)
    orders = StarSchema.read(spark, data_dir).priced_orders()
    median = train(store, orders.filter(col("order_completion_date") < cut_off))
    scored = predict(store, orders.filter(col("order_created_date") >= cut_off))
    actual = col("actual_days")
    predictions, metrics = materialize_with_metrics(
        scored.select(
            "order_id", _valid_lead_days().alias("actual_days"), "predicted_days"
        ),
        finished_orders=count(actual),
        mean_absolute_error=avg(F.abs(actual - col("predicted_days"))),
        baseline_error=avg(F.abs(actual - lit(median))),
    )
    store.report(MODEL, **metrics)
    return predictions
