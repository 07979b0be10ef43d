"""Independent DuckDB reference queries used to test the data quality checks."""

from guildhall.schemas import DIMENSIONS, FACT, FACT_KEY, TEXT
from guildhall.sources.sql import SOURCE_ORDERS, NULL_KEY_PARTS, STAGING_COLUMNS
from guildhall.sources.staging import EXTRACT_TABLES

_ORDER_IDS = "order_id, order_created_date, craftsman_id, product_id, customer_id"

ORPHAN_ORDERS = f"""
SELECT 'src2' AS source, {_ORDER_IDS}, 'product' AS missing
FROM src2_orders_customers ANTI JOIN src2_craftsman_products USING (product_id, craftsman_id)
UNION ALL
SELECT 'src3', {_ORDER_IDS}, if(maker, 'customer', if(buyer, 'craftsman', 'both'))
FROM (SELECT *, EXISTS (FROM src3_craftsmen m WHERE m.craftsman_id = o.craftsman_id) AS maker,
                EXISTS (FROM src3_customers c WHERE c.customer_id = o.customer_id) AS buyer
      FROM src3_orders o)
WHERE NOT (maker AND buyer)
UNION ALL
SELECT 'ext', {_ORDER_IDS}, 'customer'
FROM ext_product_orders ANTI JOIN ext_customers USING (customer_id)
"""

SOURCE_RECONCILIATION = f"""
WITH raw (source, raw_rows) AS (
    SELECT 'src1', count(*) FROM src1_orders_wide
    UNION ALL SELECT 'src2', count(*) FROM src2_orders_customers
    UNION ALL SELECT 'src3', count(*) FROM src3_orders
    UNION ALL SELECT 'ext', count(*) FROM ext_product_orders
), once AS (
    SELECT *, count(*) OVER (PARTITION BY {STAGING_COLUMNS}) AS senders
    FROM (SELECT *, count(*) AS copies FROM ({SOURCE_ORDERS}) GROUP BY ALL)
), lost AS ({ORPHAN_ORDERS})
SELECT source, raw_rows, (SELECT count(*) FROM lost WHERE lost.source = raw.source) AS lost_rows,
       coalesce(sum(copies), 0)::BIGINT AS joined_rows, count(copies) AS distinct_rows,
       count(copies) FILTER (senders > 1) AS shared_rows,
       count(copies) FILTER ({NULL_KEY_PARTS} <> '') AS rejected_rows,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS price_total
FROM raw LEFT JOIN once USING (source)
GROUP BY source, raw_rows
"""

CROSS_SOURCE_DUPLICATE_ORDERS = f"""
SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
       customer_name, customer_email, order_created_date,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
       count(DISTINCT order_id) AS order_ids,
       count(DISTINCT row(order_completion_date, order_status)) AS states
FROM ({SOURCE_ORDERS}) WHERE {NULL_KEY_PARTS} = ''
GROUP BY ALL HAVING count(DISTINCT source) > 1
"""


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
           if({is_text}, count(*) FILTER ({column}::TEXT = ''), NULL) AS empty_rows,
           if({is_text}, count(*) FILTER (regexp_matches({column}::TEXT, '^ | $')), NULL)
               AS padded_rows,
           if({is_text}, max(length({column}::TEXT)), NULL)::INT AS max_length
    FROM {table}
    """


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(spec.name, column.name, column.dataType == TEXT)
    for spec in EXTRACT_TABLES
    for column in spec.schema
)


def _key_checks_sql(table: str, id_column: str, key_cols: list[str]) -> str:
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    return f"""
    SELECT '{table}', unnest(['repeated_id', 'null_key', 'repeated_key', 'null_load_dttm']),
           unnest([count(*) - count(DISTINCT {id_column}),
                   count(*) FILTER (NOT ({has_key})),
                   count(*) FILTER ({has_key})
                   - count(DISTINCT row({", ".join(key_cols)})) FILTER ({has_key}),
                   count(*) - count(load_dttm)])
    FROM {table}
    """


_INTEGRITY_CHECKS = " UNION ALL ".join(
    [
        *(_key_checks_sql(d.table.name, d.id, d.key) for d in DIMENSIONS),
        _key_checks_sql(FACT.name, FACT.id_column, FACT_KEY),
        *(
            f"""SELECT 'f_order', 'missing_{d.name}', count(*)
                FROM f_order ANTI JOIN {d.table.name} USING ({d.id})"""
            for d in DIMENSIONS
        ),
    ]
)

WAREHOUSE_INTEGRITY_AUDIT = f"""
SELECT *, bad_rows = 0 AS passed FROM ({_INTEGRITY_CHECKS}) found (table_name, check_name, bad_rows)
"""

ORDER_ANOMALIES = """
SELECT * FROM (
    SELECT order_id, unnest([
        if(order_created_date IS NULL, 'undated', NULL),
        if(order_completion_date < order_created_date, 'completed_before_created', NULL),
        if(order_completion_date > load_dttm::DATE, 'completed_after_load', NULL),
        if(order_status IN ('created', 'in progress', 'delivery', 'done'), NULL, 'unknown_status'),
        if(order_status = 'done' AND order_completion_date IS NULL, 'done_without_date', NULL),
        if(order_status IN ('created', 'in progress', 'delivery')
           AND order_completion_date IS NOT NULL, 'open_with_date', NULL)
    ]) AS rule, order_created_date, order_completion_date, order_status
    FROM f_order
) WHERE rule IS NOT NULL
"""

REPEAT_CRAFTSMAN_ORDERS = """
SELECT customer_id, craftsman_id, count(*) AS orders, count(DISTINCT product_id) AS products,
       count(DISTINCT order_created_date) AS order_days,
       min(order_created_date) AS first_date, max(order_created_date) AS last_date
FROM f_order GROUP BY ALL HAVING count(*) > 1
"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE traits AS (
    SELECT customer_id, customer_birthday, nullif(customer_name, '') AS name,
           nullif(translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM d_customer
), links (customer_id, other) AS (
    SELECT a.customer_id, b.customer_id FROM traits a JOIN traits b USING (email)
    UNION SELECT a.customer_id, b.customer_id
    FROM traits a JOIN traits b USING (name, customer_birthday)
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM d_customer
    UNION SELECT reach.customer_id, links.other
    FROM reach JOIN links ON links.customer_id = reach.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
