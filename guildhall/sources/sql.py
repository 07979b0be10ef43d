"""Independent DuckDB SQL reference implementation of staging, used by the tests."""

STAGING_COLUMNS = """
    order_id, order_created_date, order_completion_date, order_status,
    craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
    product_id, product_name, product_description, product_type, product_price,
    customer_id, customer_name, customer_address, customer_birthday, customer_email
"""

SOURCE_ORDERS = f"""
SELECT 'src1' AS source, {STAGING_COLUMNS} FROM src1_orders_wide
UNION ALL
SELECT 'src2', {STAGING_COLUMNS}
FROM src2_orders_customers JOIN src2_craftsman_products USING (product_id, craftsman_id)
UNION ALL
SELECT 'src3', {STAGING_COLUMNS}
FROM src3_orders JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
UNION ALL
SELECT 'ext', {STAGING_COLUMNS} FROM ext_product_orders JOIN ext_customers USING (customer_id)
"""

STAGED_ORDERS = f"SELECT DISTINCT * EXCLUDE (source) FROM ({SOURCE_ORDERS})"

# The names of a staged row's null key columns; empty if none are null.
NULL_KEY_PARTS = """concat_ws(',',
    if(order_created_date IS NULL, 'order_created_date', NULL),
    if(craftsman_name IS NULL, 'craftsman_name', NULL),
    if(craftsman_email IS NULL, 'craftsman_email', NULL),
    if(product_name IS NULL, 'product_name', NULL),
    if(product_description IS NULL, 'product_description', NULL),
    if(product_price IS NULL, 'product_price', NULL),
    if(customer_name IS NULL, 'customer_name', NULL),
    if(customer_email IS NULL, 'customer_email', NULL))"""
