SELECT
    state,
    product_id,
    product_name,
    count(*) AS shipped_lines,
    sum(ship_date - order_date)::DOUBLE / count(*) AS avg_delivery_days,
    dense_rank() OVER (PARTITION BY state ORDER BY avg_delivery_days) AS rank_fastest,
    dense_rank() OVER (PARTITION BY state ORDER BY avg_delivery_days DESC) AS rank_slowest
FROM fact_sales_order JOIN dim_product USING (product_sk) JOIN dim_geography USING (geography_sk)
WHERE ship_date IS NOT NULL
GROUP BY state, product_id, product_name
