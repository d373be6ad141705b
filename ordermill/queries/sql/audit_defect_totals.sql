SELECT
    defect_type,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    row_number() OVER (ORDER BY count(*) DESC, defect_type) AS position
FROM {line_defects}
GROUP BY defect_type
