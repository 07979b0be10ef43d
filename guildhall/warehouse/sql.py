"""Independent DuckDB SQL reference implementations of the warehouse jobs, used by the tests."""

from guildhall.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from guildhall.sources.sql import NULL_KEY_PARTS, STAGED_ORDERS

RUN_TIME = "TIMESTAMP '2025-01-01 03:00:00'"
PERIOD = "date_trunc('month', order_created_date)::DATE"
LEAD_DAYS = """
if(order_completion_date > order_created_date,
   order_completion_date - order_created_date, NULL)::INT
"""


def _has_key_sql(dimension: Dimension) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in dimension.key)


def merged_dimension_sql(
    d: Dimension, staged_sql: str = STAGED_ORDERS, id_floor: str = "0"
) -> str:
    """Build SQL for a merged dimension with ``old_id``, ``action`` and old attributes (``had``)."""
    key = ", ".join(d.key)
    newest_first = ", ".join(
        f"{c} DESC NULLS LAST" for c in ["order_created_date", *d.attributes]
    )
    return f"""
    SELECT coalesce(
               old.{d.id},
               greatest((SELECT max({d.id}) FROM {d.table.name}), {id_floor}, 0)
               + row_number() OVER (PARTITION BY old.{d.id} IS NULL ORDER BY {key})) AS {d.id},
           {key},
           {", ".join(f"if(sent, new.{c}, old.{c}) AS {c}" for c in d.attributes)},
           if(sent, {RUN_TIME}, load_dttm) AS load_dttm,
           old.{d.id} AS old_id,
           CASE WHEN old.{d.id} IS NULL THEN 'inserted' WHEN sent THEN 'updated' ELSE 'kept' END
               AS action,
           struct_pack({", ".join(f"{c} := old.{c}" for c in d.attributes)}) AS had,
           {" OR ".join(f"new.{c} IS DISTINCT FROM old.{c}" for c in d.attributes)} AS differs
    FROM {d.table.name} old
    FULL JOIN (
        SELECT {key}, {", ".join(d.attributes)}, true AS sent
        FROM ({staged_sql}) WHERE {_has_key_sql(d)}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}) = 1
    ) new USING ({key})
    """


def resolved_orders_sql(staged_sql: str = STAGED_ORDERS, prefix: str = "d") -> str:
    """Build SQL that resolves staged rows to ids from the ``<prefix>_*`` dimension tables."""
    return f"""
    SELECT p.product_id, m.craftsman_id, c.customer_id,
           order_created_date, order_completion_date, order_status
    FROM ({staged_sql})
    JOIN {prefix}_product p USING (product_name, product_description, product_price)
    JOIN {prefix}_craftsman m USING (craftsman_name, craftsman_email)
    JOIN {prefix}_customer c USING (customer_name, customer_email)
    """


def merged_fact_sql(resolved_sql: str) -> str:
    """Build SQL for the merged fact table, with each row's old values and its ``action``."""
    key = "order_created_date, product_id, craftsman_id, customer_id"
    return f"""
    SELECT coalesce(
               old.order_id,
               greatest((SELECT max(order_id) FROM f_order), 0)
               + row_number() OVER (PARTITION BY old.order_id IS NULL ORDER BY {key})) AS order_id,
           old.order_id AS old_order_id, product_id, craftsman_id, customer_id, order_created_date,
           if(sent, new.order_completion_date, old.order_completion_date) AS order_completion_date,
           if(sent, new.order_status, old.order_status) AS order_status,
           old.order_completion_date AS old_completion_date, old.order_status AS old_status,
           if(sent, {RUN_TIME}, load_dttm) AS load_dttm,
           CASE WHEN old.order_id IS NULL THEN 'inserted' WHEN sent THEN 'updated' ELSE 'kept' END
               AS action
    FROM f_order old
    FULL JOIN (
        SELECT *, true AS sent FROM ({resolved_sql}) WHERE order_created_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}
            ORDER BY order_completion_date DESC NULLS LAST,
                     CASE order_status WHEN 'done' THEN 1 WHEN 'delivery' THEN 2
                          WHEN 'in progress' THEN 3 WHEN 'created' THEN 4 ELSE 5 END,
                     order_status DESC NULLS LAST) = 1
    ) new USING ({key})
    """


def _upsert_sql(d: Dimension) -> str:
    return f"SELECT {', '.join(d.table.columns)}, old_id, action FROM ({merged_dimension_sql(d)})"


def _key_columns_sql(d: Dimension) -> str:
    name, detail, price = [*d.key, "NULL::DECIMAL(15, 2)"][:3]
    return f"""'{d.name}' AS dimension,
               {name} AS key_name, {detail} AS key_detail, {price} AS key_price"""


UPSERTED_CRAFTSMEN = _upsert_sql(CRAFTSMAN)
UPSERTED_PRODUCTS = _upsert_sql(PRODUCT)
UPSERTED_CUSTOMERS = _upsert_sql(CUSTOMER)

CUSTOMER_CHANGE_FEED = f"""
SELECT old_id, customer_name, customer_email, if(old_id IS NULL, 'inserted', 'changed') AS action,
       had.customer_address AS old_address, customer_address AS new_address,
       had.customer_birthday AS old_birthday, customer_birthday AS new_birthday
FROM ({merged_dimension_sql(CUSTOMER)}) merged
WHERE merged.action = 'inserted' OR merged.action = 'updated' AND differs
"""

RESOLVED_ORDERS = resolved_orders_sql()

UPSERTED_ORDERS = (
    f"SELECT * FROM ({merged_fact_sql(RESOLVED_ORDERS)}) WHERE action <> 'kept'"
)

SURROGATE_IDS = " UNION ALL ".join(f"""
    SELECT {_key_columns_sql(d)},
           (SELECT coalesce(max({d.id}), 0) FROM {d.table.name})
           + row_number() OVER (ORDER BY {", ".join(d.key)}) AS new_id
    FROM (SELECT {", ".join(d.key)} FROM ({STAGED_ORDERS}) WHERE {_has_key_sql(d)}
          EXCEPT SELECT {", ".join(d.key)} FROM {d.table.name})
    """ for d in DIMENSIONS)

MERGE_KEY_CONFLICTS = " UNION ALL ".join(f"""
    SELECT {_key_columns_sql(d)}, versions, staged_rows, count({d.id}) AS warehouse_rows
    FROM (SELECT {", ".join(d.key)}, count(*) AS staged_rows,
                 count(DISTINCT row({", ".join(d.attributes)})) AS versions
          FROM ({STAGED_ORDERS}) WHERE {_has_key_sql(d)} GROUP BY ALL)
    LEFT JOIN {d.table.name} USING ({", ".join(d.key)})
    WHERE versions > 1
    GROUP BY ALL
    """ for d in DIMENSIONS)

LOAD_REJECTS = (
    f"SELECT *, {NULL_KEY_PARTS} AS reasons FROM ({STAGED_ORDERS}) WHERE reasons <> ''"
)

ORDER_DETAILS = f"""
SELECT order_id, customer_id, customer_name, customer_email, craftsman_id, craftsman_name,
       product_id, product_name, product_type, product_price,
       order_created_date, order_completion_date, order_status,
       {LEAD_DAYS} AS lead_days, {PERIOD} AS report_period
FROM f_order JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)
JOIN d_customer USING (customer_id)
"""

_SURVIVOR_JOINS = "".join(f"""
    LEFT JOIN (SELECT {d.id}, min({d.id}) OVER (PARTITION BY {", ".join(d.key)}) AS {d.name}
               FROM {d.table.name} WHERE {_has_key_sql(d)}) USING ({d.id})
    """ for d in DIMENSIONS)

DEDUPLICATED_ORDERS = f"""
SELECT *, count(*) OVER same_order AS merged_rows
FROM (SELECT order_id, coalesce(product, product_id) AS product_id,
             coalesce(craftsman, craftsman_id) AS craftsman_id,
             coalesce(customer, customer_id) AS customer_id,
             order_created_date, order_completion_date, order_status, load_dttm
      FROM f_order {_SURVIVOR_JOINS})
WINDOW same_order AS (PARTITION BY product_id, craftsman_id, customer_id,
                                   coalesce(order_created_date::TEXT, order_id::TEXT))
QUALIFY row_number() OVER (same_order ORDER BY load_dttm DESC NULLS LAST, order_id DESC) = 1
"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH daily AS (
    SELECT customer_name, customer_email, order_created_date AS day,
           max(customer_address) AS customer_address
    FROM ({STAGED_ORDERS})
    WHERE {_has_key_sql(CUSTOMER)} AND customer_address IS NOT NULL AND order_created_date IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY day)
              - row_number() OVER (PARTITION BY customer_name, customer_email, customer_address
                                   ORDER BY day) AS island
    FROM daily
), periods AS (
    SELECT customer_name, customer_email, customer_address, island, min(day) AS valid_from
    FROM islands GROUP BY ALL
)
SELECT customer_name, customer_email, (row_number() OVER in_turn)::INT AS version,
       customer_address, valid_from, lead(valid_from) OVER in_turn AS valid_to
FROM periods WINDOW in_turn AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
"""

CUSTOMER_RECORDS = """
SELECT 'src1' AS source, customer_id, customer_name, customer_email FROM src1_orders_wide
UNION ALL SELECT 'src2', customer_id, customer_name, customer_email FROM src2_orders_customers
UNION ALL SELECT 'src3', customer_id, customer_name, customer_email FROM src3_customers
UNION ALL SELECT 'ext', customer_id, customer_name, customer_email FROM ext_customers
"""

CUSTOMER_ID_CROSSWALK = f"""
SELECT source, r.customer_id AS source_customer_id, c.customer_id AS warehouse_customer_id,
       count(*) AS source_rows
FROM ({CUSTOMER_RECORDS}) r LEFT JOIN d_customer c USING (customer_name, customer_email)
WHERE r.customer_id IS NOT NULL
GROUP BY ALL
"""
