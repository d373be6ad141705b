SELECT
    order_id, order_date, ship_date, (ship_date - order_date)::INT AS delivery_days, ship_mode,
    customer_sk, product_sk, geography_sk, sales, quantity, discount, profit,
    source_month, batch_loaded_at
FROM {keyed_staged_lines} ANTI JOIN fact_sales_order USING (order_id, product_sk)
WHERE order_id IS NOT NULL AND product_sk IS NOT NULL
