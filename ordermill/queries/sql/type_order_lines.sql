SELECT
    ingest_ord, t.row_id, t.order_date, t.ship_date, t.sales, t.quantity, t.discount, t.profit,
    concat_ws(';',
        CASE WHEN r.row_id IS NOT NULL AND t.row_id IS NULL THEN 'row_id' END,
        CASE WHEN r.order_date IS NOT NULL AND t.order_date IS NULL THEN 'order_date' END,
        CASE WHEN r.ship_date IS NOT NULL AND t.ship_date IS NULL THEN 'ship_date' END,
        CASE WHEN r.sales IS NOT NULL AND t.sales IS NULL THEN 'sales' END,
        CASE WHEN r.quantity IS NOT NULL AND t.quantity IS NULL THEN 'quantity' END,
        CASE WHEN r.discount IS NOT NULL AND t.discount IS NULL THEN 'discount' END,
        CASE WHEN r.profit IS NOT NULL AND t.profit IS NULL THEN 'profit' END
    ) AS unreadable_columns
FROM {typed_lines} t JOIN order_lines_raw r USING (ingest_ord)
