SELECT
    state,
    strftime(order_date, '%Y-%m') AS month,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(sales)::DOUBLE / nullif(sum(quantity), 0) AS avg_price,
    avg(ship_date - order_date) AS avg_delivery_days,
    sum(profit)::DOUBLE AS total_profit,
    sum(profit)::DOUBLE / nullif(sum(sales), 0) AS profit_margin,
    count(DISTINCT customer_sk) AS distinct_customers
FROM fact_sales_order JOIN dim_geography USING (geography_sk)
GROUP BY ALL
