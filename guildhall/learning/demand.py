"""Top-down demand forecasting: fit market trend and seasonality, then allocate by category share.

Pooling lets categories with short or sparse history use the market-wide pattern. Both the market
model and the category shares use the full history, with exponentially decaying monthly weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    months_between,
    posexplode,
    try_divide,
    when,
)

from guildhall.functions.dates import month_start
from guildhall.functions.orders import has_created_date, report_period
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import StarSchema

MONTHS_PER_YEAR = 12
# Monthly weight decay factors for the market model and the category shares.
MARKET_MEMORY, SHARE_MEMORY = 0.9, 0.75
# L2 penalty on trend and seasonality, in units of orders. It only matters when history is sparse.
PRIOR_ORDERS = 5.0
FIT_ITERATIONS = 50


def forecast_market_demand(history: np.ndarray, months: int) -> np.ndarray:
    """Return fitted monthly order counts for ``history``, followed by ``months`` forecast values.

    Fits a Poisson regression on trend and month of year using Newton's method.
    """
    time = np.arange(-len(history), months)
    # Model growth as a power law of market age, so it slows down rather than compounds.
    trend = np.log1p(time / (len(history) + MONTHS_PER_YEAR))
    x_all = np.column_stack(
        [np.ones(len(time)), trend, np.eye(MONTHS_PER_YEAR)[time % MONTHS_PER_YEAR]]
    )
    x_train = x_all[: len(history)]
    weights = MARKET_MEMORY ** -time[: len(history)]
    penalty = np.diag([1e-6] + [PRIOR_ORDERS] * (1 + MONTHS_PER_YEAR))
    coefs = np.zeros(x_all.shape[1])
    coefs[0] = np.log1p(history.max(initial=0))
    for _ in range(FIT_ITERATIONS):
        expected = np.exp(x_train @ coefs)
        grad = x_train.T @ (weights * (history - expected)) - penalty @ coefs
        coefs += np.linalg.solve(
            x_train.T * (weights * expected) @ x_train + penalty, grad
        ).clip(-1, 1)
    return np.exp(x_all @ coefs)


def forecast_category_orders(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 9, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast monthly orders per category from earlier history, alongside the actual counts."""
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError(f"can forecast 1 to {MONTHS_PER_YEAR} months, not {months}")
    start = month_start(lit(first_month))
    month = col("month")
    # Months are offsets from the first forecast month, so historical months are negative.
    monthly_counts = materialize(
        StarSchema.read(spark, data_dir)
        .priced_orders()
        .filter(isnotnull("product_type") & has_created_date())
        .withColumn("month", months_between(report_period(), start).cast("int"))
        .groupBy("product_type", "month")
        .count()
    )
    market_totals = dict(
        monthly_counts.filter(month < 0).groupBy("month").sum("count").collect()
    )
    past_months = np.arange(min(market_totals, default=-1), 0)
    demand = forecast_market_demand(
        np.array([market_totals.get(m, 0) for m in past_months]), months
    )
    cumulative_demand = np.cumsum(
        (demand[: len(past_months)] * SHARE_MEMORY**-past_months)[::-1]
    )

    window = Window.partitionBy("product_type")
    weighted_orders = F.sum(
        when(month < 0, col("count") * F.pow(SHARE_MEMORY, -month))
    ).over(window)
    share = try_divide(weighted_orders, get(lit(cumulative_demand), -month - 1))
    forecasts = (
        monthly_counts.withColumns({"share": share, "first": F.min(month).over(window)})
        .filter((month == col("first")) & (month < 0))
        .select(
            "product_type",
            "share",
            posexplode(lit(demand[-months:])).alias("month", "all"),
        )
    )
    return forecasts.join(monthly_counts, ["product_type", "month"], "left").select(
        "product_type",
        add_months(start, month).alias("report_period"),
        coalesce("count", lit(0)).alias("actual_orders"),
        coalesce(col("share") * col("all"), lit(0.0)).alias("forecast_orders"),
    )
