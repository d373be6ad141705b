SELECT ingest_ord, defect_type, suggestion, source_file, row_id, order_id, product_id
FROM {line_defects}
WHERE defect_type NOT IN ('Duplicate Rows', 'Invalid Dates', 'Postal Code Length')
