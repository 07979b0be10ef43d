"""Independent DuckDB SQL reference implementations of the analytics jobs, used in tests."""

from guildhall.report.sql import STAR_ORDERS
from guildhall.warehouse.sql import LEAD_DAYS, PERIOD

AS_OF = "DATE '2024-12-15'"
REVENUE = "coalesce(sum(product_price), 0)::DECIMAL(25, 2)"
COMMISSION = f"round({REVENUE} * 0.1, 2)::DECIMAL(25, 2)"
_IS_OPEN = """
order_completion_date IS NULL AND order_status IN ('created', 'in progress', 'delivery')
"""

PRICED_ORDERS = f"""
SELECT * EXCLUDE (load_dttm), {PERIOD} AS report_period, {LEAD_DAYS} AS lead_days
FROM f_order JOIN d_product USING (product_id)
"""
DATED_ORDERS = f"{PRICED_ORDERS} WHERE order_created_date IS NOT NULL"

CRAFTSMAN_REPORT = f"""
SELECT craftsman_id, report_period, craftsman_name, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue,
       {COMMISSION} AS platform_income,
       ({REVENUE} - {COMMISSION})::DECIMAL(25, 2) AS craftsman_income,
       round_even(median(lead_days::DOUBLE), 0)::INT AS median_lead_days,
       first(product_type ORDER BY same_type DESC, product_type NULLS LAST) AS top_category,
       count(*) FILTER (order_status = 'done') AS done_orders,
       count(*) FILTER (order_status <> 'done') AS not_done_orders
FROM (SELECT *, count(*) OVER (PARTITION BY craftsman_id, report_period, product_type) AS same_type
      FROM ({STAR_ORDERS}) WHERE report_period IS NOT NULL)
GROUP BY ALL
"""

PLATFORM_INCOME_ROLLUP = f"""
SELECT CASE grouping(order_year, order_month, product_type) WHEN 0 THEN 'month_category'
            WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 6 THEN 'category' ELSE 'total' END AS level,
       order_year, order_month, product_type, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue,
       {COMMISSION} AS platform_income
FROM (SELECT *, year(report_period)::INT AS order_year, month(report_period)::INT AS order_month
      FROM ({DATED_ORDERS}))
GROUP BY GROUPING SETS (ROLLUP (order_year, order_month, product_type), (product_type))
HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_CATEGORY_MONTH = f"""
SELECT report_period, product_type,
       (row_number() OVER (PARTITION BY report_period, product_type
                           ORDER BY count(*) DESC, product_id))::INT AS place,
       product_id, product_name, count(*) AS orders, {REVENUE} AS revenue
FROM ({DATED_ORDERS})
GROUP BY report_period, product_type, product_id, product_name
QUALIFY place <= 3
"""

CRAFTSMAN_REVENUE_CLASSES = f"""
SELECT craftsman_id, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS so_far,
             sum(revenue) OVER () AS total
      FROM (SELECT craftsman_id, {REVENUE} AS revenue FROM ({PRICED_ORDERS}) GROUP BY ALL)
      WHERE revenue > 0
      WINDOW best_first AS (ORDER BY revenue DESC, craftsman_id))
"""

PRODUCT_PRICE_CHANGES = f"""
SELECT *, (product_price - previous_price)::DOUBLE / nullif(previous_price, 0) AS relative_change
FROM (SELECT product_name, product_description, product_price,
             min(order_created_date) AS first_order_date, count(*) AS orders,
             lag(product_price) OVER (PARTITION BY product_name, product_description
                                      ORDER BY first_order_date, product_price) AS previous_price
      FROM ({DATED_ORDERS})
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL
            AND product_price IS NOT NULL
      GROUP BY product_name, product_description, product_price)
WHERE previous_price IS NOT NULL
"""

LEAD_TIME_PERCENTILES = f"""
SELECT product_type, report_period, count(*) AS orders, quantile_cont(lead_days, 0.5) AS p50,
       quantile_cont(lead_days, 0.9) AS p90, quantile_cont(lead_days, 0.99) AS p99,
       max(lead_days) AS max_days
FROM ({DATED_ORDERS}) WHERE lead_days IS NOT NULL GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
SELECT backlog_date::DATE AS backlog_date, product_type, count(*) AS open_orders,
       {REVENUE} AS open_value
FROM (SELECT product_type, product_price,
             unnest(range(greatest(order_created_date, DATE '2022-01-01'),
                          least(order_completion_date, {AS_OF} + 1),
                          INTERVAL 1 DAY)) AS backlog_date
      FROM ({DATED_ORDERS}) WHERE order_completion_date IS NOT NULL OR {_IS_OPEN})
GROUP BY ALL
"""

OVERDUE_OPEN_ORDERS = f"""
SELECT order_id, craftsman_id, customer_id, order_status,
       ({AS_OF} - order_created_date)::INT AS age_days, usual_days
FROM f_order
JOIN (SELECT craftsman_id, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS usual_days
      FROM (SELECT craftsman_id, {LEAD_DAYS} AS days FROM f_order)
      WHERE days IS NOT NULL GROUP BY craftsman_id) USING (craftsman_id)
WHERE {_IS_OPEN} AND age_days > usual_days
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_id, {PERIOD} AS visit,
           min({PERIOD}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM f_order WHERE order_created_date IS NOT NULL
)
SELECT *, active_customers / cohort_size AS retention
FROM (SELECT cohort_month, date_diff('month', cohort_month, visit)::INT AS months_since,
             count(DISTINCT customer_id) AS active_customers FROM visits GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
USING (cohort_month)
"""

RFM_METRICS = f"""
SELECT customer_id, ({AS_OF} - max(order_created_date))::INT AS recency_days, count(*) AS orders,
       {REVENUE} AS spend
FROM ({PRICED_ORDERS}) WHERE order_created_date <= {AS_OF} GROUP BY ALL
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM ({RFM_METRICS})
"""

CUSTOMER_RUNNING_VALUE = f"""
SELECT order_id, customer_id, order_created_date, row_number() OVER in_turn AS order_number,
       coalesce(sum(product_price) OVER in_turn, 0)::DECIMAL(25, 2) AS running_spend,
       (order_created_date - lag(order_created_date) OVER in_turn)::INT AS days_since_previous,
       coalesce(sum(product_price) OVER recently, 0)::DECIMAL(25, 2) AS spend_90_days
FROM ({DATED_ORDERS})
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY order_created_date, order_id),
       recently AS (PARTITION BY customer_id ORDER BY order_created_date
                    RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""

CATEGORY_MIX_BY_AGE = f"""
SELECT age_group, product_type, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS order_share
FROM (SELECT *, if(customer_birthday <= order_created_date,
                   year(age(order_created_date, customer_birthday)) // 10 * 10,
                   NULL)::INT AS age_group
      FROM ({DATED_ORDERS}) JOIN d_customer USING (customer_id))
GROUP BY age_group, product_type
"""

SIMILAR_CRAFTSMEN = """
WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY craftsman_id) AS customers
    FROM (SELECT DISTINCT craftsman_id, customer_id FROM f_order)
), pairs AS (
    SELECT a.craftsman_id, b.craftsman_id AS other_craftsman_id, count(*) AS shared_customers,
           count(*) / (any_value(a.customers + b.customers) - count(*)) AS similarity
    FROM served a JOIN served b USING (customer_id)
    WHERE a.craftsman_id <> b.craftsman_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT craftsman_id,
       (row_number() OVER (PARTITION BY craftsman_id
                           ORDER BY similarity DESC, other_craftsman_id))::INT AS place,
       other_craftsman_id, shared_customers, similarity
FROM pairs QUALIFY place <= 5
"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, report_period, product_type
    FROM ({DATED_ORDERS}) WHERE product_type IS NOT NULL
), subsets AS (
    SELECT customer_id, report_period, [product_type] AS types FROM items
    UNION ALL
    SELECT customer_id, report_period, list_append(types, product_type)
    FROM subsets JOIN items USING (customer_id, report_period) WHERE product_type > types[-1]
), total AS (SELECT count(DISTINCT row(customer_id, report_period)) FROM items)
SELECT array_to_string(types, '|') AS categories, len(types)::INT AS set_size,
       count(*) AS baskets, count(*) / (FROM total) AS support
FROM subsets GROUP BY types HAVING count(*) >= 5 AND count(*) * 200 >= (FROM total)
"""

HOT_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows,
       (SELECT count(*) FROM f_order) AS total_rows
FROM (UNPIVOT (SELECT customer_id, craftsman_id, product_id FROM f_order)
      ON COLUMNS(*) INTO NAME column_name VALUE key_value)
GROUP BY column_name, key_value HAVING count(*) * 100 >= (SELECT count(*) FROM f_order)
"""
