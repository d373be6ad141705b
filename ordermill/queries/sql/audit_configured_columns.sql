SELECT
    result[1] AS check_name,
    result[2] AS column_name,
    count(ingest_ord) FILTER (result[3]) AS failing_rows,
    count(DISTINCT source_file) FILTER (result[3]) AS failing_files,
    min(ingest_ord) FILTER (result[3]) AS first_ingest_ord
FROM (
    SELECT r.ingest_ord, r.source_file, unnest([
        ('missing', 'order_id', r.order_id IS NULL),
        ('missing', 'customer_id', r.customer_id IS NULL),
        ('missing', 'product_id', r.product_id IS NULL),
        ('missing', 'quantity', t.quantity IS NULL),
        ('missing', 'sales', t.sales IS NULL),
        ('missing', 'order_date', r.order_date IS NULL),
        ('missing', 'ship_date', r.ship_date IS NULL),
        ('negative', 'sales', t.sales < 0),
        ('negative', 'profit', t.profit < 0),
        ('negative', 'quantity', t.quantity < 0),
        ('date_format', 'order_date', t.order_date IS NULL),
        ('date_format', 'ship_date', t.ship_date IS NULL),
        ('category', 'category',
            coalesce(r.category, '') NOT IN ('Office Supplies', 'Furniture', 'Technology')),
        ('postal_length', 'postal_code', coalesce(length(r.postal_code), 0) != 5)
    ]) AS result
    FROM (FROM order_lines_raw UNION ALL BY NAME SELECT NULL AS ingest_ord) r
    LEFT JOIN {typed_lines} t USING (ingest_ord)
)
GROUP BY ALL
