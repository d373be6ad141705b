SELECT ingest_ord, source_file, order_id, product_id, array_to_string(defects, ';') AS defect_types
FROM {audited_lines}
