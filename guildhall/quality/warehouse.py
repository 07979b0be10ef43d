"""Data quality audits of the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from guildhall.functions.nulls import any_null, all_not_null
from guildhall.functions.orders import (
    STATUSES,
    has_open_status,
    has_created_date,
    is_done,
)
from guildhall.operators.bitmaps import bitmap_anti_join
from guildhall.operators.hot_keys import is_broadcastable
from guildhall.operators.joins import union_all
from guildhall.schemas import DIMENSIONS, FACT, FACT_KEY, Dimension, TableSpec
from guildhall.sources.parquet import read_table
from guildhall.storage.constraints import ConstraintError
from guildhall.warehouse.star import StarSchema


def _unpivot_check_counts(table: TableSpec, counts: DataFrame) -> DataFrame:
    """Unpivot a single row of violation counts into one row per check."""
    return counts.unpivot([], counts.columns, "check_name", "bad_rows").select(
        lit(table.name).alias("table_name"),
        "check_name",
        coalesce("bad_rows", lit(0)).alias("bad_rows"),
    )


def _count_key_violations(
    df: DataFrame, table: TableSpec, key_cols: list[str]
) -> DataFrame:
    id_checks = df.agg(
        (count("*") - count_distinct(table.id_column)).alias("repeated_id"),
        count_if(isnull("load_dttm")).alias("null_load_dttm"),
    )
    key_checks = df.agg(
        count_if(any_null(key_cols)).alias("null_key"),
        (count_if(all_not_null(key_cols)) - count_distinct(*key_cols)).alias(
            "repeated_key"
        ),
    )
    return _unpivot_check_counts(table, id_checks).union(
        _unpivot_check_counts(table, key_checks)
    )


def _count_orphan_orders(star: StarSchema) -> DataFrame:
    """Count the orders with no matching dimension row, per dimension.

    Large dimensions use a bitmap anti join. For small ones, orders are pre-aggregated by id.
    """

    def count_orphans(dimension: Dimension) -> DataFrame:
        dim_df = star.members(dimension)
        name = f"missing_{dimension.name}"
        if not is_broadcastable(dim_df):
            return bitmap_anti_join(star.orders, dim_df, dimension.id).agg(
                count("*").alias(name)
            )
        order_counts = star.orders.groupBy(dimension.id).count()
        return order_counts.join(dim_df, dimension.id, "anti").agg(
            F.sum("count").alias(name)
        )

    return union_all(_unpivot_check_counts(FACT, count_orphans(d)) for d in DIMENSIONS)


def require_dimension_rows(star: StarSchema) -> None:
    """Raise ``ConstraintError`` unless every order has a matching row in all three dimensions."""
    if (
        failed_checks := _count_orphan_orders(star)
        .filter(col("bad_rows") > 0)
        .collect()
    ):
        details = ", ".join(
            f"{row.check_name}: {row.bad_rows}" for row in failed_checks
        )
        raise ConstraintError(f"orders without their dimension rows ({details})")


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the unenforced constraints on ids, natural keys, load timestamps and foreign keys."""
    star = StarSchema.read(spark, data_dir)
    check_results = [
        *(_count_key_violations(star.members(d), d.table, d.key) for d in DIMENSIONS),
        _count_key_violations(star.orders, FACT, FACT_KEY),
        _count_orphan_orders(star),
    ]
    return union_all(check_results).withColumn("passed", col("bad_rows") == 0)


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order dates and statuses, returning one row per order and violated rule."""
    completion_date = col("order_completion_date")
    status = col("order_status")
    rules = {
        "undated": ~has_created_date(),
        "completed_before_created": completion_date < col("order_created_date"),
        "completed_after_load": completion_date > col("load_dttm").cast("date"),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "done_without_date": is_done() & completion_date.isNull(),
        "open_with_date": has_open_status() & completion_date.isNotNull(),
    }
    violation = explode(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    return (
        read_table(spark, data_dir, FACT)
        .select(
            "order_id",
            violation.alias("rule"),
            "order_created_date",
            completion_date,
            status,
        )
        .filter(isnotnull("rule"))
    )


def repeat_craftsman_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-craftsman pairs with more than one order.

    Grouping sets count orders once by product and once by day. Combining two distinct counts with
    a regular count would make Spark expand every row into three.
    """
    pair_cols = ["customer_id", "craftsman_id"]
    date_col = "order_created_date"
    return (
        read_table(spark, data_dir, FACT)
        .groupingSets(
            [[*pair_cols, "product_id"], [*pair_cols, date_col]],
            *pair_cols,
            "product_id",
            date_col,
        )
        .count()
        .groupBy(pair_cols)
        .agg(
            F.sum(when(isnotnull("product_id"), col("count"))).alias("orders"),
            count("product_id").alias("products"),
            count(date_col).alias("order_days"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        .filter(col("orders") > 1)
    )
