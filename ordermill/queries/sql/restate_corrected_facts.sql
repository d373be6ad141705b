SELECT
    f.order_id,
    f.product_sk,
    l.order_date,
    l.ship_date,
    (l.ship_date - l.order_date)::INT AS delivery_days,
    l.sales::DECIMAL(18, 2) AS sales,
    l.quantity::INT AS quantity,
    l.discount::DECIMAL(9, 4) AS discount,
    l.profit::DECIMAL(18, 2) AS profit,
    f.order_date AS previous_order_date,
    f.sales AS previous_sales
FROM fact_sales_order f
JOIN dim_product p USING (product_sk)
JOIN {merged_staged_lines} l ON l.order_id = f.order_id AND l.product_id = p.product_id
WHERE l.customer_id IS NOT NULL AND l.order_date IS NOT NULL AND (
    l.order_date != f.order_date
    OR l.ship_date IS DISTINCT FROM f.ship_date
    OR l.sales IS DISTINCT FROM f.sales
    OR l.quantity IS DISTINCT FROM f.quantity
    OR l.discount IS DISTINCT FROM f.discount
    OR l.profit IS DISTINCT FROM f.profit
)
