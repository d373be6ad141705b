SELECT source_file, defect_type, description, suggestion, count(*) AS row_count
FROM {line_defects}
GROUP BY ALL
