SELECT
    state,
    ship_mode,
    count(*) AS line_count,
    quantile_disc(ship_date - order_date, 0.5)::INT AS p50_days,
    quantile_disc(ship_date - order_date, 0.9)::INT AS p90_days,
    quantile_disc(ship_date - order_date, 0.99)::INT AS p99_days
FROM fact_sales_order JOIN dim_geography USING (geography_sk)
WHERE ship_date IS NOT NULL
GROUP BY state, ship_mode
