SELECT
    strftime(if(s.row_id IS NULL, f.order_date, s.order_date), '%Y-%m') AS month,
    CASE
        WHEN s.row_id IS NULL THEN 'fact_only'
        WHEN s.order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
        WHEN s.order_date IS NULL THEN 'missing_date'
        WHEN p.product_sk IS NULL THEN 'unknown_product'
        WHEN f.order_id IS NULL THEN 'not_loaded'
        WHEN [s.sales, s.quantity, s.profit] IS DISTINCT FROM [f.sales, f.quantity, f.profit]
            THEN 'differs'
        ELSE 'loaded'
    END AS status,
    count(*) AS row_count,
    sum(if(s.row_id IS NULL, f.sales, s.sales)) AS total_sales
FROM staged_orders s
LEFT JOIN dim_product p USING (product_id)
FULL JOIN fact_sales_order f ON f.order_id = s.order_id AND f.product_sk = p.product_sk
GROUP BY ALL
