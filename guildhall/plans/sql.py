"""Independent DuckDB SQL reference queries for the warehouse load's results, used by the tests."""

from guildhall.schemas import DIMENSIONS, WAREHOUSE_TABLES
from guildhall.sources.sql import NULL_KEY_PARTS, STAGED_ORDERS, STAGING_COLUMNS
from guildhall.warehouse.sql import (
    merged_dimension_sql,
    merged_fact_sql,
    resolved_orders_sql,
)

# Defines CTEs staged, merged_<dimension> (with merge details), loaded_<dimension> and loaded_fact.
LOADED_TABLES = ", ".join(
    [
        f"staged AS MATERIALIZED ({STAGED_ORDERS})",
        *(f"""
            merged_{d.name} AS MATERIALIZED (
                {merged_dimension_sql(d, "FROM staged", f"(SELECT max({d.id}) FROM f_order)")}),
            loaded_{d.name} AS (SELECT {", ".join(d.table.columns)} FROM merged_{d.name})
            """ for d in DIMENSIONS),
        f"loaded_fact AS MATERIALIZED ({merged_fact_sql(resolved_orders_sql('FROM staged', 'loaded'))})",
    ]
)

_LOADED_STAR = """
loaded_fact f LEFT JOIN loaded_craftsman USING (craftsman_id)
LEFT JOIN loaded_product USING (product_id) LEFT JOIN loaded_customer USING (customer_id)
"""

FACT_AFTER_LOAD = f"""
WITH {LOADED_TABLES}
SELECT order_id, old_order_id, craftsman_email, customer_email, product_name, product_price,
       order_created_date, order_completion_date, order_status, f.load_dttm
FROM {_LOADED_STAR}
"""

RELEASED_ORDERS = f"""
WITH {LOADED_TABLES}
SELECT product_id, craftsman_id, customer_id,
       order_created_date, order_completion_date, order_status, load_dttm, action
FROM loaded_fact
WHERE action = 'inserted' AND NOT (product_id IN (SELECT product_id FROM d_product)
                                   AND craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
                                   AND customer_id IN (SELECT customer_id FROM d_customer))
"""

_EMPTY_WAREHOUSE = ", ".join(
    f"{spec.name} AS (FROM main.{spec.name} WHERE false)" for spec in WAREHOUSE_TABLES
)

STAR_AFTER_FIRST_LOAD = f"""
WITH {_EMPTY_WAREHOUSE}, {LOADED_TABLES}
SELECT * EXCLUDE (order_id, craftsman_id, product_id, customer_id)
FROM (SELECT {STAGING_COLUMNS}, f.load_dttm FROM {_LOADED_STAR})
"""


def _load_summary_sql(
    table: str, merged_cte: str, changed_condition: str, rejected_condition: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated' AND ({changed_condition})) AS changed,
           count(*) FILTER (action = 'updated' AND NOT ({changed_condition})) AS restamped,
           count(*) FILTER (action = 'kept') AS untouched,
           (SELECT count(*) FROM staged WHERE {rejected_condition}) AS rejected, count(*) AS rows_after
    FROM {merged_cte}
    """


_FACT_DIFFERS = """
order_completion_date IS DISTINCT FROM old_completion_date
OR order_status IS DISTINCT FROM old_status
"""

LOAD_SUMMARY = f"WITH {LOADED_TABLES} " + " UNION ALL ".join(
    [
        *(
            _load_summary_sql(
                d.table.name,
                f"merged_{d.name}",
                "differs",
                f"'{d.name}' IN {NULL_KEY_PARTS}",
            )
            for d in DIMENSIONS
        ),
        _load_summary_sql(
            "f_order", "loaded_fact", _FACT_DIFFERS, f"{NULL_KEY_PARTS} <> ''"
        ),
    ]
)

ROW_COUNTS_AROUND_RESTART = f"""
SELECT table_name, rows_before, if(table_name = 'f_order', rows_before, rows_after) AS rows_stopped,
       rows_after AS rows_restarted, rows_after AS rows_repeated,
       rows_after - untouched AS stamped_last
FROM ({LOAD_SUMMARY})
"""
