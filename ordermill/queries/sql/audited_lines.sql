-- The raw lines with the list of their defects, where those lie, and the verdict.
WITH checked AS (
    SELECT
        r.*,
        t.sales AS sales_value,
        t.order_date AS order_day,
        t.ship_date AS ship_day,
        coalesce(t.order_date, CASE
            WHEN regexp_full_match(r.order_date, '\d\d?/\d\d?/\d\d\d\d|\d\d\d\d-\d\d-\d\d')
                AND r.order_date NOT LIKE '%0000%'
            THEN try_strptime(r.order_date, ['%d/%m/%Y', '%Y-%m-%d'])::DATE
        END) AS lenient_order_day,
        coalesce(t.ship_date, CASE
            WHEN regexp_full_match(r.ship_date, '\d\d?/\d\d?/\d\d\d\d|\d\d\d\d-\d\d-\d\d')
                AND r.ship_date NOT LIKE '%0000%'
            THEN try_strptime(r.ship_date, ['%d/%m/%Y', '%Y-%m-%d'])::DATE
        END) AS lenient_ship_day,
        list_filter([
            CASE WHEN row_number() OVER (
                PARTITION BY r.order_id, r.product_id ORDER BY ingest_ord
            ) > 1 THEN ['Duplicate Rows', 'order_id/product_id'] END,
            CASE WHEN row_number() OVER (
                PARTITION BY r.order_id, r.product_id, t.sales ORDER BY ingest_ord
            ) > 1 THEN ['Special Duplicates', 'order_id/product_id/sales'] END,
            CASE WHEN r.order_id IS NULL OR r.customer_id IS NULL OR r.product_id IS NULL
                OR r.order_date IS NULL OR r.ship_date IS NULL
                OR t.quantity IS NULL OR t.sales IS NULL
                THEN ['Missing Values', 'mandatory_columns'] END,
            CASE WHEN t.sales < 0 THEN ['Negative quantitys', 'sales'] END,
            CASE WHEN t.quantity < 0 AND t.profit > 0
                THEN ['Quantity-Profit Logic', 'quantity/profit'] END,
            CASE WHEN t.quantity = 0 AND t.sales > 0
                THEN ['quantity-Sales Logic', 'quantity/sales'] END,
            CASE WHEN t.order_date IS NULL THEN ['Invalid Dates', 'order_date'] END,
            CASE WHEN t.ship_date IS NULL THEN ['Invalid Dates', 'ship_date'] END,
            CASE WHEN lenient_order_day > lenient_ship_day
                THEN ['Order Date After Delivery Date', 'order_date/ship_date'] END,
            CASE WHEN coalesce(r.category, '') NOT IN ('Office Supplies', 'Furniture', 'Technology')
                THEN ['Unexpected Category', 'category'] END,
            CASE WHEN coalesce(length(r.postal_code), 0) != 5
                THEN ['Postal Code Length', 'postal_code'] END
        ], lambda finding: finding IS NOT NULL) AS findings
    FROM order_lines_raw r JOIN {typed_lines} t USING (ingest_ord)
)
SELECT
    *,
    [finding[1] FOR finding IN findings] AS defects,
    array_to_string([finding[2] FOR finding IN findings], ';') AS defect_columns,
    CASE
        WHEN len(defects) = 0 THEN 'Valid'
        WHEN list_has_all(['Missing Values', 'Invalid Dates', 'Postal Code Length'], defects)
            THEN 'Invalid Fix'
        ELSE 'Invalid Remove'
    END AS verdict
FROM checked
