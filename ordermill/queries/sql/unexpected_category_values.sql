SELECT
    category,
    count(*) AS row_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT source_file) AS file_count,
    min(ingest_ord) AS first_ingest_ord,
    'Check with Customer' AS solution
FROM order_lines_raw
WHERE category IS NULL OR category NOT IN ('Office Supplies', 'Furniture', 'Technology')
GROUP BY category
