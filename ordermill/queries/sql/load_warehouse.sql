WITH new_lines AS (FROM {load_staging}),
all_lines AS (FROM staged_orders UNION ALL FROM new_lines),
old_rows AS (
    SELECT 'staged_orders' AS table_name, sales FROM staged_orders
    UNION ALL SELECT 'dim_customer', NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', NULL FROM dim_product
    UNION ALL SELECT 'dim_geography', NULL FROM dim_geography
    UNION ALL SELECT 'fact_sales_order', sales FROM fact_sales_order
), new_rows AS (
    WITH staged_orders AS (FROM all_lines)
    SELECT 'staged_orders' AS table_name, sales FROM new_lines
    UNION ALL SELECT 'dim_customer', NULL FROM {new_customers}
    UNION ALL SELECT 'dim_product', NULL FROM {new_products}
    UNION ALL SELECT 'dim_geography', NULL FROM {new_places}
    UNION ALL SELECT 'fact_sales_order', sales FROM {pending_facts}
)
SELECT
    table_name,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted,
    count(is_new) AS rows_after,
    sum(sales) AS total_sales
FROM unnest([
    'staged_orders', 'dim_customer', 'dim_product', 'dim_geography', 'fact_sales_order'
]) names (table_name)
LEFT JOIN (SELECT *, false AS is_new FROM old_rows UNION ALL SELECT *, true FROM new_rows)
    USING (table_name)
GROUP BY table_name
