"""Test the physical plan properties and skew handling the jobs need to scale on a cluster."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from guildhall.analytics import customers, sales
from guildhall.operators import joins
from guildhall.operators.joins import (
    join_aggregate,
    find_existing_keys,
    to_row_struct,
    with_group_aggregates,
)
from guildhall.quality import identity
from guildhall.report import delta, measures, views
from guildhall.schemas import CUSTOMER
from guildhall.sources.staging import union_source_orders, read_extracts
from guildhall.storage.scratch import materialize
from guildhall.warehouse import facts
from guildhall.warehouse.star import StarSchema
from tests.comparison import values
from tests.samples import customer, default_dimensions, wide_order, write_tables


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot_rows(spark, configure, many_tasks):
    """Lower the AQE skew thresholds and return a DataFrame with a third of its rows on key 0."""
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(30_000, numPartitions=4).withColumn("key", key)


def test_join_aggregate_uses_skew_join(hot_rows, plan_of):
    assert "skew=true" in plan_of(
        join_aggregate(hot_rows, hot_rows.groupBy("key").count(), "key")
    )


def test_join_followed_by_distinct_uses_skew_join(spark, hot_rows, plan_of):
    joined_df = hot_rows.join(spark.range(30_000).toDF("key"), "key")
    assert "skew=true" in plan_of(to_row_struct(joined_df, ["key", "id"]).distinct())


def test_duplicate_customer_records_do_not_fan_out_orders(spark, tmp_path):
    orders = [wide_order(n) for n in range(300)]
    customer_rows = [customer(1)] * 300
    source_dir = write_tables(
        tmp_path, ext_product_orders=orders, ext_customers=customer_rows
    )
    assert (
        values(union_source_orders(read_extracts(spark, source_dir)), "copies")
        == [(300,)] * 300
    )


def test_small_batch_lookup_uses_broadcast_semi_join(spark, plan_of):
    plan = plan_of(
        find_existing_keys(spark.range(10**7), materialize(spark.range(-5, 5)), ["id"])
    )
    assert (
        re.search(r"BroadcastHashJoin .*LeftSemi", plan) and "SortMergeJoin" not in plan
    )


def test_report_uses_partial_aggregation_without_windows(spark, small_dir, plan_of):
    plan = plan_of(measures.report_rows(StarSchema.read(spark, small_dir)))
    assert "partial_percentile" in plan and "partial_mode" in plan
    assert not re.search("Window|Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_repartitions_only_inputs_that_would_leave_cores_idle(
    spark, small_dir, monkeypatch
):
    orders_df = StarSchema.read(spark, small_dir).orders
    assert joins.repartition_if_small(orders_df, "order_id") is orders_df
    monkeypatch.setattr(joins, "SMALLEST_TASK_BYTES", 1)
    partition_ids_df = (
        joins.repartition_if_small(orders_df, "order_id")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(joins, "SMALLEST_SPLIT_BYTES", 1)
    assert joins.repartition_if_small(orders_df, "order_id") is orders_df


def test_repartitioning_orders_does_not_change_measures(
    spark, awkward_dir, monkeypatch
):
    def collect_results():
        report_dfs = (
            measures.report_rows(StarSchema.read(spark, awkward_dir)),
            views.customer_month_metrics(spark, awkward_dir),
            views.report_with_idle_months(spark, awkward_dir),
            sales.craftsman_report(spark, awkward_dir),
        )
        return [Counter(df.collect()) for df in report_dfs]

    single_partition_results = collect_results()
    monkeypatch.setattr(joins, "SMALLEST_TASK_BYTES", 1)
    assert (
        all(single_partition_results) and collect_results() == single_partition_results
    )


def test_pipeline_joins_spread_skewed_customer_across_partitions(
    spark, tmp_path, many_tasks, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    customer_rows = [customer(n) for n in range(2000)]
    orders = [
        wide_order(n) | customer_rows[n % 2000 if n % 3 else 0] for n in range(9000)
    ]
    tables = default_dimensions() | {
        "d_customer": customer_rows,
        "ext_customers": customer_rows,
    }
    data_dir = write_tables(
        tmp_path, **tables, f_order=orders, ext_product_orders=orders
    )
    star = StarSchema.read(spark, data_dir)
    source_orders_df = union_source_orders(read_extracts(spark, data_dir))
    for joined_df in (
        source_orders_df,
        facts.resolve_keys(source_orders_df, star),
        star.flat_orders(),
        star.look_up(star.orders, star.customers, CUSTOMER, "semi"),
        delta.orders_changed_since(star, date(2024, 1, 1)),
    ):
        rows = values(joined_df, "customer_id", spark_partition_id())
        assert [customer_id for customer_id, _ in rows] == sorted(
            order["customer_id"] for order in orders
        )
        partition_counts = Counter(
            partition_id for customer_id, partition_id in rows if customer_id == 0
        )
        assert max(partition_counts.values()) < 0.4 * partition_counts.total()


def test_change_detection_is_exact_with_small_bitmap(spark, small_dir, plan_of):
    star = StarSchema.read(spark, small_dir)
    watermark = date(2024, 12, 1)
    exact_df, small_bitmap_df = (
        delta.orders_changed_since(star, watermark, words) for words in (1 << 20, 2)
    )
    assert plan_of(small_bitmap_df).count("partial_bit_or") == 3
    assert values(small_bitmap_df, "order_id") == values(exact_df, "order_id")


def test_pairs_with_same_name_and_birthday_are_spread_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicate_customers = [customer(1, customer_id=n) for n in range(2000)]
    pairs_df = identity.customer_lookalike_pairs(
        spark, write_tables(tmp_path, d_customer=duplicate_customers)
    )
    partition_counts = [
        row_count
        for _, row_count in values(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 2000 * 1999 // 2 and max(
        partition_counts
    ) < 0.4 * sum(partition_counts)


def test_group_aggregates_spread_hot_key_across_partitions(hot_rows, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = with_group_aggregates(hot_rows, "key", "id", peers=count("*"))
    df = df.withColumn("task", spark_partition_id())
    hot_key_rows = [row for row in df.collect() if row.key == 0]
    assert {row.peers for row in hot_key_rows} == {len(hot_key_rows)} == {10_000}
    assert len({row.task for row in hot_key_rows}) == 20


def test_ranking_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(sales.top_products_by_category_month(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_no_window_spans_all_orders_of_a_customer(spark, small_dir, plan_of):
    plan = plan_of(customers.customer_running_value(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\(([^()]*)", plan)
    assert windows and all("slice" in window for window in windows)
