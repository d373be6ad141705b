WITH facts AS (FROM {sales_report_extract})
SELECT
    grain,
    grain_value,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(profit)::DOUBLE AS total_profit,
    sum(profit)::DOUBLE / nullif(sum(sales), 0) AS profit_margin,
    avg(ship_date - order_date) AS avg_delivery_days,
    count(DISTINCT customer_id) AS distinct_customers
FROM (
    SELECT 'month' AS grain, month AS grain_value, * FROM facts
    UNION ALL SELECT 'state', state, * FROM facts WHERE city IS NOT NULL
    UNION ALL SELECT 'product', product_id, * FROM facts WHERE product_id IS NOT NULL
    UNION ALL SELECT 'customer', customer_id, * FROM facts WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'segment', segment, * FROM facts WHERE customer_id IS NOT NULL
)
GROUP BY grain, grain_value
