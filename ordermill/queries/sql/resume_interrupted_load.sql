SELECT
    order_id, product_id, customer_id, state, city, postal_code,
    order_date, delivery_days, sales, quantity
FROM {pending_facts}
