"""Data quality checks that profile the source extracts and reconcile them with staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from guildhall.functions import money
from guildhall.functions.nulls import any_null, all_not_null, concat_matching_names
from guildhall.operators.joins import join_aggregate, union_all
from guildhall.schemas import LONG, ORDER_NATURAL_KEY, STAGING, TEXT, required
from guildhall.sources.staging import (
    EXTRACT_TABLES,
    SYSTEM_NAMES,
    SYSTEMS,
    Extracts,
    SourceSystem,
    union_source_orders,
    read_extracts,
)
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import materialize
from guildhall.storage.table import publish


def _flag_missing_records(system: SourceSystem, extracts: Extracts) -> DataFrame:
    """Return a source system's orders, with ``missing`` naming any unmatched lookup record."""
    orders = extracts[system.orders.name]
    missing = lit(None).cast(TEXT)
    for lookup in system.lookups:
        lookup_keys = extracts[lookup.table.name].select(lookup.ids).distinct()
        flagged_keys = lookup_keys.withColumn(lookup.record, lit(True))
        orders = join_aggregate(orders, flagged_keys, lookup.ids, "left")
        missing_label = when(missing.isNull(), lookup.record).otherwise("both")
        missing = when(isnull(lookup.record), missing_label).otherwise(missing)
    return orders.select(
        lit(system.name).alias("source"),
        "order_id",
        "order_created_date",
        "craftsman_id",
        "product_id",
        "customer_id",
        missing.alias("missing"),
    )


def source_orphan_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders dropped during staging because they reference a missing record."""
    systems = [system for system in SYSTEMS if system.lookups]
    extracts = read_extracts(
        spark, data_dir, [t for system in systems for t in system.tables]
    )
    orders = union_all(_flag_missing_records(system, extracts) for system in systems)
    return publish(orders.filter(isnotnull("missing")), "orphan_orders", output_dir)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source system's orders with staging using row counts and control totals."""
    extracts = read_extracts(spark, data_dir)
    raw_counts = union_all(
        _flag_missing_records(system, extracts).agg(
            lit(system.name).alias("source"),
            count("*").alias("raw_rows"),
            count("missing").alias("lost_rows"),
        )
        for system in SYSTEMS
    )

    # Count each row's occurrences per source with a single shuffle of the wide rows.
    per_source = (
        when(col("source") == s, col("copies")).otherwise(0) for s in SYSTEM_NAMES
    )
    counts = array(*map(F.sum, per_source))
    deduped = (
        union_source_orders(extracts)
        .groupBy(STAGING.columns)
        .agg(counts.alias("copies"))
    )
    staged_totals = (
        deduped.select(
            explode(map_from_arrays(lit(SYSTEM_NAMES), "copies")).alias(
                "source", "rows"
            ),
            (size(array_remove("copies", 0)) > 1).alias("shared"),
            any_null(ORDER_NATURAL_KEY).alias("rejected"),
            "product_price",
        )
        .filter(col("rows") > 0)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("joined_rows"),
            count("*").alias("distinct_rows"),
            count_if("shared").alias("shared_rows"),
            count_if("rejected").alias("rejected_rows"),
            F.sum("product_price").alias("price_total"),
        )
    )
    totals = raw_counts.join(staged_totals, "source", "left")
    return totals.withColumn("price_total", money.amount_or_zero("price_total")).fillna(
        0
    )


def cross_source_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders duplicated across source systems, with their distinct id and state counts.

    Duplicates are rare and the natural key is wide, so candidates are first selected by key hash
    and only those rows are compared on the full key.
    """
    orders = materialize(
        union_source_orders(read_extracts(spark, data_dir))
        .filter(all_not_null(ORDER_NATURAL_KEY))
        .select(
            "source",
            "order_id",
            "order_completion_date",
            "order_status",
            *ORDER_NATURAL_KEY,
        )
        .withColumn("key_hash", xxhash64(*ORDER_NATURAL_KEY))
    )
    source_flags = {name: bool_or(col("source") == name) for name in SYSTEM_NAMES}
    n_sources = sum(flag.cast("int") for flag in source_flags.values()).alias("senders")
    candidates = materialize(
        orders.groupBy("key_hash").agg(n_sources).filter(col("senders") > 1)
    )
    return (
        orders.join(candidates, "key_hash", "semi")
        .groupBy(*ORDER_NATURAL_KEY[1:], "order_created_date")
        .agg(
            concat_matching_names(source_flags).alias("sources"),
            count_distinct("order_id").alias("order_ids"),
            count_distinct(struct("order_completion_date", "order_status")).alias(
                "states"
            ),
        )
        .filter(col("sources").contains(","))
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column for nulls, distinct values, and empty or padded strings.

    Columns are unpivoted and counted by value in one shuffle. A distinct count per column would
    instead replicate every row once for each of its columns.
    """
    extracts = read_extracts(spark, data_dir)
    columns = [(spec.name, column) for spec in EXTRACT_TABLES for column in spec.schema]

    def unpivot_table(table: str) -> DataFrame:
        struct_exprs = [
            f"struct({index}L AS number, CAST({column.name} AS string) AS value)"
            for index, (source_table, column) in enumerate(columns)
            if source_table == table
        ]
        return extracts[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    value, row_count = col("value"), col("count")
    is_padded = value.startswith(" ") | value.endswith(" ")
    column_stats = (
        union_all(map(unpivot_table, extracts))
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.sum(when(value == "", row_count)).alias("empty_rows"),
            F.sum(when(is_padded, row_count)).alias("padded_rows"),
            F.max(length(value)).alias("max_length"),
        )
    )

    # Left join from the declared columns so that empty extracts still appear in the profile.
    schema = StructType(
        required(number=LONG, table_name=TEXT, column_name=TEXT, type=TEXT)
    )
    column_metadata = [
        dict(
            zip(
                schema.names,
                (index, table, column.name, column.dataType.simpleString()),
            )
        )
        for index, (table, column) in enumerate(columns)
    ]
    counts = ["total_rows", "null_rows", "distinct_values"]
    text_counts = ["empty_rows", "padded_rows"]
    is_text = col("type") == TEXT.simpleString()
    text_metrics = (
        when(is_text, col(c)).alias(c) for c in [*text_counts, "max_length"]
    )
    return (
        create_dataframe(spark, column_metadata, schema)
        .join(column_stats, "number", "left")
        .fillna(0, [*counts, *text_counts])
        .select("table_name", "column_name", *counts, *text_metrics)
    )
