"""Independent DuckDB SQL reference implementations of the report jobs, used by the tests."""

from guildhall.warehouse.sql import LEAD_DAYS, PERIOD

WATERMARK = "DATE '2024-12-01'"


def star_orders_sql(fact_table: str = "f_order", prefix: str = "d") -> str:
    """Build SQL that joins orders to the dimension tables (``<prefix>_craftsman``, etc.)."""
    return f"""
    SELECT f.*, c.* EXCLUDE (customer_id, load_dttm), craftsman_name, product_type, product_price,
           {PERIOD} AS report_period, {LEAD_DAYS} AS lead_days,
           m.load_dttm AS craftsman_load, p.load_dttm AS product_load, c.load_dttm AS customer_load,
           greatest(f.load_dttm, m.load_dttm, p.load_dttm, c.load_dttm) AS last_load
    FROM {fact_table} f JOIN {prefix}_craftsman m USING (craftsman_id)
    JOIN {prefix}_product p USING (product_id) JOIN {prefix}_customer c USING (customer_id)
    """


STAR_ORDERS = star_orders_sql()


def _metrics_sql(orders_sql: str) -> str:
    """Build SQL for the report columns in wide types. The mean uses integer cents to stay exact."""
    return f"""
    WITH counted AS ({orders_sql}),
    per_customer AS (
        SELECT customer_id, coalesce(sum(spend), 0) AS customer_ltv,
               first(craftsman_id ORDER BY n DESC, craftsman_id) AS top_craftsman_id
        FROM (SELECT customer_id, craftsman_id, count(*) AS n, sum(product_price) AS spend
              FROM counted GROUP BY ALL)
        GROUP BY ALL
    ), per_month AS (
        SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
               report_period, count(*) AS n, count(product_price) AS priced,
               (coalesce(sum(product_price), 0) * 100)::HUGEINT AS cents,
               round_even(median(lead_days::DOUBLE), 0)::INT AS middle,
               first(product_type ORDER BY same_type DESC, product_type NULLS LAST) AS category,
               list(order_status) AS statuses
        FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, report_period, product_type)
                        AS same_type FROM counted)
        GROUP BY ALL
    )
    SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
           customer_ltv::DECIMAL(25, 2) AS customer_ltv,
           ((sign(cents) * ((abs(cents) + 5) // 10))::DECIMAL(30, 0) * 0.01)::DECIMAL(25, 2)
               AS platform_income_month,
           n AS count_month_orders,
           ((sign(cents) * ((2 * abs(cents) + priced) // (2 * greatest(priced, 1))))::DECIMAL(30, 0)
            * 0.01)::DECIMAL(15, 2) AS avg_month_price_order,
           middle AS median_month_order_lead_time_days,
           category AS top_month_product_category,
           top_craftsman_id,
           len([s FOR s IN statuses IF s = 'created']) AS count_month_order_created,
           len([s FOR s IN statuses IF s = 'in progress']) AS count_month_order_in_progress,
           len([s FOR s IN statuses IF s = 'delivery']) AS count_month_order_delivery,
           len([s FOR s IN statuses IF s = 'done']) AS count_month_order_done,
           len([s FOR s IN statuses IF s <> 'done']) AS count_month_order_not_done,
           report_period
    FROM per_month JOIN per_customer USING (customer_id)
    """


def validated_rows_sql(orders_sql: str) -> str:
    """Build SQL for every customer-month in the given star orders, with its ``violations``."""
    return f"""
    SELECT *, concat_ws(',',
        if(customer_name IS NULL, 'customer_name', NULL),
        if(customer_address IS NULL, 'customer_address', NULL),
        if(customer_birthday IS NULL, 'customer_birthday', NULL),
        if(customer_email IS NULL, 'customer_email', NULL),
        if(abs(customer_ltv) >= 10000000000000, 'customer_ltv', NULL),
        if(abs(platform_income_month) >= 10000000000000, 'platform_income_month', NULL),
        if(abs(avg_month_price_order) >= 100000000, 'avg_month_price_order', NULL),
        if(median_month_order_lead_time_days > 32767, 'median_month_order_lead_time_days', NULL),
        if(report_period IS NULL, 'report_period', NULL)) AS violations
    FROM ({_metrics_sql(orders_sql)})
    """


def valid_rows_sql(orders_sql: str) -> str:
    """Build SQL for the customer-months that pass report validation, without ids."""
    return f"""
    SELECT * EXCLUDE (violations) REPLACE (
        customer_ltv::DECIMAL(15, 2) AS customer_ltv,
        platform_income_month::DECIMAL(15, 2) AS platform_income_month,
        avg_month_price_order::DECIMAL(10, 2) AS avg_month_price_order,
        median_month_order_lead_time_days::SMALLINT AS median_month_order_lead_time_days)
    FROM ({validated_rows_sql(orders_sql)}) WHERE violations = ''
    """


def report_sql(orders_sql: str, last_id: str = "0") -> str:
    """Extend ``valid_rows_sql`` with sequential ids starting after ``last_id``."""
    return f"""
    SELECT {last_id} + row_number() OVER (ORDER BY report_period, customer_id) AS id, *
    FROM ({valid_rows_sql(orders_sql)})
    """


CUSTOMER_REPORT = report_sql(STAR_ORDERS)

REPORT_QUARANTINE = f"""
SELECT customer_id, report_period, count_month_orders, violations
FROM ({validated_rows_sql(STAR_ORDERS)}) WHERE violations <> ''
"""

CHANGED_ORDERS = f"""
SELECT order_id, customer_id, craftsman_id, product_id, report_period,
       (load_dttm > {WATERMARK}) IS TRUE AS order_changed,
       (craftsman_load > {WATERMARK}) IS TRUE AS craftsman_changed,
       (customer_load > {WATERMARK}) IS TRUE AS customer_changed,
       (product_load > {WATERMARK}) IS TRUE AS product_changed
FROM ({STAR_ORDERS}) WHERE last_load > {WATERMARK}
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, count(order_id) AS orders,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_ltv,
       coalesce(sum(product_price) FILTER (order_status = 'done'), 0)::DECIMAL(25, 2) AS done_value,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
FROM d_customer LEFT JOIN ({STAR_ORDERS}) USING (customer_id)
GROUP BY ALL
"""

CUSTOMER_MONTH_METRICS = f"""
SELECT customer_id, report_period, platform_income_month, count_month_orders,
       avg_month_price_order, median_month_order_lead_time_days, COLUMNS('count_month_order_')
FROM ({_metrics_sql(STAR_ORDERS)}) WHERE report_period IS NOT NULL
"""

CUSTOMER_MONTH_TOP_CATEGORY = f"""
SELECT *, count(*) OVER (PARTITION BY customer_id, report_period, top_orders) AS tied_types,
       (sum(top_orders) OVER same_month)::BIGINT AS month_orders
FROM (SELECT customer_id, report_period, product_type, count(*) AS top_orders
      FROM ({STAR_ORDERS}) WHERE report_period IS NOT NULL GROUP BY ALL)
WINDOW same_month AS (PARTITION BY customer_id, report_period)
QUALIFY row_number() OVER (same_month ORDER BY top_orders DESC, product_type NULLS LAST) = 1
"""

CUSTOMER_TOP_CRAFTSMAN = f"""
SELECT *, count(*) OVER (PARTITION BY customer_id, top_orders) AS tied_craftsmen,
       top_orders / sum(top_orders) OVER (PARTITION BY customer_id) AS order_share
FROM (SELECT customer_id, craftsman_id, craftsman_name, count(*) AS top_orders
      FROM ({STAR_ORDERS}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY top_orders DESC, craftsman_id) = 1
"""

REPORT_WITH_IDLE_MONTHS = f"""
WITH figures AS ({_metrics_sql(STAR_ORDERS)}),
calendar AS (
    SELECT customer_id,
           (DATE '2022-01-01' + to_months(unnest(range(36))::INT))::DATE AS report_period
    FROM d_customer
)
SELECT customer_id, report_period,
       coalesce(lifetime.customer_ltv, 0)::DECIMAL(25, 2) AS customer_ltv,
       coalesce(platform_income_month, 0)::DECIMAL(25, 2) AS platform_income_month,
       coalesce(count_month_orders, 0) AS count_month_orders,
       coalesce(avg_month_price_order, 0)::DECIMAL(15, 2) AS avg_month_price_order,
       median_month_order_lead_time_days, top_month_product_category, top_craftsman_id,
       coalesce(COLUMNS('count_month_order_'), 0)
FROM calendar
LEFT JOIN (SELECT DISTINCT customer_id, customer_ltv FROM figures) lifetime USING (customer_id)
LEFT JOIN figures USING (customer_id, report_period)
"""
