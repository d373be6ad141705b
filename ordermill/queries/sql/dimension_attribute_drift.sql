SELECT * EXCLUDE (order_date), count(*) AS staged_rows, max(order_date) AS last_order_date
FROM (
    SELECT
        'customer' AS dimension,
        customer_id AS business_id,
        unnest(['customer_name', 'segment']) AS attribute,
        unnest([s.customer_name, s.segment]) AS staged_value,
        unnest([d.customer_name, d.segment]) AS dimension_value,
        order_date
    FROM staged_orders s JOIN dim_customer d USING (customer_id)
    UNION ALL
    SELECT
        'product' AS dimension,
        product_id AS business_id,
        unnest(['product_name', 'sub_category', 'category']) AS attribute,
        unnest([s.product_name, s.sub_category, s.category]) AS staged_value,
        unnest([d.product_name, d.sub_category, d.category]) AS dimension_value,
        order_date
    FROM staged_orders s JOIN dim_product d USING (product_id)
)
WHERE staged_value IS NOT NULL AND staged_value IS DISTINCT FROM dimension_value
GROUP BY ALL
