SELECT
    'dm_sales_by_state_month' AS mart_name,
    count(*) AS row_count,
    'state' AS key_column,
    count(DISTINCT state) AS distinct_keys
FROM {mart_sales_by_state_month}
UNION ALL
SELECT 'dm_best_customers', count(*), 'customer_id', count(DISTINCT customer_id)
FROM {mart_best_customers}
UNION ALL
SELECT 'dm_products_by_state', count(*), 'product_id', count(DISTINCT product_id)
FROM {mart_products_by_state}
