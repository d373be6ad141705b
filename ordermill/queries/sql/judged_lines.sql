-- The typed lines with the reason for which cleaning drops them, or null.
SELECT
    * EXCLUDE (sign_reason),
    coalesce(sign_reason, CASE WHEN row_number() OVER (
        PARTITION BY order_id, product_id, sign_reason ORDER BY sales DESC NULLS LAST, ingest_ord
    ) > 1 THEN 'Duplicate order_id/product_id (kept highest sales)' END) AS drop_reason,
    sign_reason IS NULL AS is_sound
FROM (
    SELECT *, CASE
        WHEN sales < 0 THEN 'Negative sales'
        WHEN quantity < 0 AND profit > 0 THEN 'Quantity-Profit Logic'
        WHEN quantity = 0 AND sales > 0 THEN 'Quantity-Sales Logic'
    END AS sign_reason
    FROM {typed_lines}
)
