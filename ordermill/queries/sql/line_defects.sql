-- One row per audited line and kind of defect that it has.
SELECT *
FROM (SELECT *, unnest(list_distinct(defects)) AS defect_type FROM {audited_lines})
JOIN {defect_wording} USING (defect_type)
