WITH repairs AS (FROM {repair_order_dates})
SELECT c.* REPLACE (
    coalesce(c.order_date, o.repaired_date) AS order_date,
    coalesce(c.ship_date, s.repaired_date) AS ship_date
)
FROM {clean_orders} c
LEFT JOIN repairs o ON o.ingest_ord = c.ingest_ord AND o.column_name = 'order_date'
LEFT JOIN repairs s ON s.ingest_ord = c.ingest_ord AND s.column_name = 'ship_date'
