SELECT
    product_id,
    product_name,
    state,
    sum(sales)::DOUBLE AS total_sales,
    dense_rank() OVER (PARTITION BY state ORDER BY sum(sales) DESC NULLS FIRST) AS rank_top,
    dense_rank() OVER (PARTITION BY state ORDER BY sum(sales) NULLS LAST) AS rank_bottom
FROM fact_sales_order JOIN dim_product USING (product_sk) JOIN dim_geography USING (geography_sk)
GROUP BY product_id, product_name, state
