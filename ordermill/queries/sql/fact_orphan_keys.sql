SELECT
    dimension,
    surrogate_key,
    count(*) AS fact_rows,
    sum(sales) AS total_sales,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM (
    SELECT 'customer' AS dimension, customer_sk AS surrogate_key, sales, order_date
    FROM fact_sales_order ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL
    SELECT 'product', product_sk, sales, order_date
    FROM fact_sales_order ANTI JOIN dim_product USING (product_sk)
    UNION ALL
    SELECT 'geography', geography_sk, sales, order_date
    FROM fact_sales_order ANTI JOIN dim_geography USING (geography_sk)
)
GROUP BY ALL
