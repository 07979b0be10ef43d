"""Tests comparing every job expressible in SQL with its reference query on three datasets."""

from functools import cache

import pytest

from guildhall.analytics import baskets, customers, fulfilment, network, sales, sketches
from guildhall.analytics import sql as analytics_sql
from guildhall.plans import sql as load_sql
from guildhall.plans import trials
from guildhall.quality import extracts, identity
from guildhall.quality import sql as quality_sql
from guildhall.quality import warehouse as audits
from guildhall.report import checks, delta, views
from guildhall.report import sql as report_sql
from guildhall.sources import sql as sources_sql
from guildhall.sources import staging
from guildhall.warehouse import (
    dimensions,
    facts,
    keys,
    provenance,
    rejects,
    star,
    twins,
)
from guildhall.warehouse import sql as warehouse_sql
from tests.comparison import assert_matches_sql, run_queries

REFERENCE_SQL = {
    trials.warehouse_load_restart: load_sql.ROW_COUNTS_AROUND_RESTART,
    trials.warehouse_load: load_sql.FACT_AFTER_LOAD,
    trials.warehouse_first_load: load_sql.STAR_AFTER_FIRST_LOAD,
    trials.warehouse_load_summary: load_sql.LOAD_SUMMARY,
    trials.release_held_back_orders: load_sql.RELEASED_ORDERS,
    trials.customer_report_rebuild: report_sql.CUSTOMER_REPORT,
    staging.consolidate_sources: sources_sql.STAGED_ORDERS,
    dimensions.upsert_craftsman: warehouse_sql.UPSERTED_CRAFTSMEN,
    dimensions.upsert_customer: warehouse_sql.UPSERTED_CUSTOMERS,
    dimensions.upsert_product: warehouse_sql.UPSERTED_PRODUCTS,
    dimensions.customer_change_feed: warehouse_sql.CUSTOMER_CHANGE_FEED,
    facts.resolve_order_keys: warehouse_sql.RESOLVED_ORDERS,
    facts.upsert_orders: warehouse_sql.UPSERTED_ORDERS,
    keys.assign_surrogate_ids: warehouse_sql.SURROGATE_IDS,
    keys.merge_key_conflicts: warehouse_sql.MERGE_KEY_CONFLICTS,
    rejects.load_rejects: warehouse_sql.LOAD_REJECTS,
    twins.dimension_twin_repair: warehouse_sql.DEDUPLICATED_ORDERS,
    provenance.customer_address_history: warehouse_sql.CUSTOMER_ADDRESS_HISTORY,
    provenance.customer_id_crosswalk: warehouse_sql.CUSTOMER_ID_CROSSWALK,
    star.order_details: warehouse_sql.ORDER_DETAILS,
    delta.changed_orders: report_sql.CHANGED_ORDERS,
    checks.report_quarantine: report_sql.REPORT_QUARANTINE,
    views.report_with_idle_months: report_sql.REPORT_WITH_IDLE_MONTHS,
    views.customer_lifetime_value: report_sql.CUSTOMER_LIFETIME_VALUE,
    views.customer_month_metrics: report_sql.CUSTOMER_MONTH_METRICS,
    views.customer_month_top_category: report_sql.CUSTOMER_MONTH_TOP_CATEGORY,
    views.customer_top_craftsman: report_sql.CUSTOMER_TOP_CRAFTSMAN,
    extracts.source_orphan_orders: quality_sql.ORPHAN_ORDERS,
    extracts.source_reconciliation: quality_sql.SOURCE_RECONCILIATION,
    extracts.cross_source_duplicate_orders: quality_sql.CROSS_SOURCE_DUPLICATE_ORDERS,
    extracts.source_column_profile: quality_sql.SOURCE_COLUMN_PROFILE,
    audits.warehouse_integrity_audit: quality_sql.WAREHOUSE_INTEGRITY_AUDIT,
    audits.order_anomalies: quality_sql.ORDER_ANOMALIES,
    audits.repeat_craftsman_orders: quality_sql.REPEAT_CRAFTSMAN_ORDERS,
    identity.customer_identity_clusters: quality_sql.CUSTOMER_IDENTITY_CLUSTERS,
    sales.craftsman_report: analytics_sql.CRAFTSMAN_REPORT,
    sales.platform_income_rollup: analytics_sql.PLATFORM_INCOME_ROLLUP,
    sales.top_products_by_category_month: analytics_sql.TOP_PRODUCTS_BY_CATEGORY_MONTH,
    sales.craftsman_revenue_classes: analytics_sql.CRAFTSMAN_REVENUE_CLASSES,
    sales.product_price_changes: analytics_sql.PRODUCT_PRICE_CHANGES,
    fulfilment.lead_time_percentiles: analytics_sql.LEAD_TIME_PERCENTILES,
    fulfilment.open_order_backlog: analytics_sql.OPEN_ORDER_BACKLOG,
    fulfilment.overdue_open_orders: analytics_sql.OVERDUE_OPEN_ORDERS,
    customers.customer_cohort_retention: analytics_sql.CUSTOMER_COHORT_RETENTION,
    customers.customer_rfm_scores: analytics_sql.CUSTOMER_RFM_SCORES,
    customers.customer_running_value: analytics_sql.CUSTOMER_RUNNING_VALUE,
    customers.category_mix_by_age: analytics_sql.CATEGORY_MIX_BY_AGE,
    baskets.frequent_category_sets: analytics_sql.FREQUENT_CATEGORY_SETS,
    network.similar_craftsmen: analytics_sql.SIMILAR_CRAFTSMEN,
    sketches.approx_hot_keys: analytics_sql.HOT_KEYS,
}
NONDETERMINISTIC_ID_COLUMNS = {
    trials.warehouse_load: "order_id",
    trials.customer_report_rebuild: "id",
    facts.upsert_orders: "order_id",
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def check(spark):
    get_results = cache(lambda data_dir: run_queries(spark, REFERENCE_SQL, data_dir))

    def assert_matches_reference(query, data_dir):
        actual = get_results(data_dir)[query].result()
        assert_matches_sql(
            actual,
            REFERENCE_SQL[query],
            data_dir,
            NONDETERMINISTIC_ID_COLUMNS.get(query),
        )

    return assert_matches_reference


@parametrize_queries
def test_matches_sql_on_realistic_tables(check, query, small_dir):
    check(query, small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_across_many_tasks(
    check, query, awkward_dir, many_tasks
):
    check(query, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(check, query, empty_dir):
    check(query, empty_dir)
