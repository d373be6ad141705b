SELECT
    order_id, product_sk, strftime(order_date, '%Y-%m') AS month,
    order_date, ship_date, delivery_days, ship_mode,
    customer_id, customer_name, segment, product_id, product_name, category, sub_category,
    country, region, state, city, postal_code, sales, quantity, discount, profit,
    c.customer_sk IS NOT NULL AND p.product_sk IS NOT NULL AND g.geography_sk IS NOT NULL
        AS fully_matched
FROM fact_sales_order
LEFT JOIN dim_customer c USING (customer_sk)
LEFT JOIN dim_product p USING (product_sk)
LEFT JOIN dim_geography g USING (geography_sk)
