SELECT
    state,
    count(*) AS line_count,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(profit)::DOUBLE AS total_profit,
    sum(profit)::DOUBLE / nullif(sum(sales), 0) AS profit_margin,
    avg(ship_date - order_date) AS avg_delivery_days,
    count(DISTINCT customer_id) AS distinct_customers
FROM fact_sales_order JOIN dim_customer USING (customer_sk) JOIN dim_geography USING (geography_sk)
WHERE year(order_date) = 2023 AND segment = 'Business'
GROUP BY state
