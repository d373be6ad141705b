SELECT
    [
        'month,state,segment', 'month,state', 'month,segment', 'month',
        'state,segment', 'state', 'segment', 'all'
    ][grouping(month, state, segment) + 1] AS grouped_by,
    month, state, segment,
    count(*) AS line_count,
    sum(sales)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(profit)::DOUBLE AS total_profit,
    sum(profit)::DOUBLE / nullif(sum(sales), 0) AS profit_margin,
    avg(ship_date - order_date) AS avg_delivery_days,
    count(DISTINCT customer_id) AS distinct_customers
FROM {sales_report_extract}
GROUP BY CUBE (month, state, segment)
HAVING line_count > 0
