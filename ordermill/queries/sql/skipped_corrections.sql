SELECT
    i.order_id,
    i.product_id,
    concat_ws(';',
        CASE WHEN i.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
        CASE WHEN i.ship_date IS DISTINCT FROM s.ship_date THEN 'ship_date' END,
        CASE WHEN round(i.sales, 2) IS DISTINCT FROM s.sales THEN 'sales' END,
        CASE WHEN i.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END,
        CASE WHEN i.discount IS DISTINCT FROM s.discount THEN 'discount' END,
        CASE WHEN round(i.profit, 2) IS DISTINCT FROM s.profit THEN 'profit' END
    ) AS changed_columns,
    s.sales AS staged_sales,
    i.sales AS incoming_sales
FROM {chosen_incoming_lines} i
JOIN {chosen_staged_lines} s
    ON s.order_id IS NOT DISTINCT FROM i.order_id AND s.product_id IS NOT DISTINCT FROM i.product_id
WHERE changed_columns != ''
