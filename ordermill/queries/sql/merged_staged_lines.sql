WITH contenders AS (
    SELECT *, false AS is_incoming FROM {chosen_staged_lines}
    UNION ALL BY NAME
    SELECT
        * REPLACE (round(sales, 2) AS sales, round(profit, 2) AS profit),
        'clean_dataset' AS source_file_name,
        true AS is_incoming
    FROM {chosen_incoming_lines}
    WHERE NOT breaks_limit
)
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY sales DESC NULLS LAST, is_incoming
) = 1
