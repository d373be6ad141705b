SELECT
    order_id,
    product_id,
    CASE WHEN NOT is_incoming THEN 'unchanged' WHEN is_staged THEN 'updated' ELSE 'inserted' END
        AS action,
    row_id, order_date, ship_date,
    sales::DECIMAL(18, 2) AS sales,
    quantity::INT AS quantity,
    profit::DECIMAL(18, 2) AS profit,
    source_file_name
FROM {merged_staged_lines}
