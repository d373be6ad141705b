SELECT
    ingest_ord,
    defect_columns,
    'Duplicate Rows' IN defects AS duplicate_check,
    if(duplicate_check, 'Remove_Duplicate_Rows', '') AS duplicate_solution,
    'Special Duplicates' IN defects AS special_duplicate_check,
    if(special_duplicate_check, 'Remove_Special_Duplicate_Rows', '') AS special_duplicate_solution,
    'Quantity-Profit Logic' IN defects AS quantity_profit_check,
    strftime(order_day, '%d-%m-%Y') AS order_date_solution,
    strftime(ship_day, '%d-%m-%Y') AS ship_date_solution,
    CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
        AS postal_code_solution
FROM {audited_lines}
