SELECT
    received_at::DATE AS received_day,
    count(*) AS total_rows,
    count(*) FILTER (NOT list_has_all(['Duplicate Rows', 'Special Duplicates'], defects))
        AS defective_rows,
    count(*) FILTER ('Missing Values' IN defects) AS missing_values,
    count(*) FILTER ('Negative quantitys' IN defects) AS negative_sales,
    count(*) FILTER ('Quantity-Profit Logic' IN defects) AS quantity_profit,
    count(*) FILTER ('quantity-Sales Logic' IN defects) AS quantity_sales,
    count(*) FILTER ('Invalid Dates' IN defects) AS invalid_dates,
    count(*) FILTER ('Order Date After Delivery Date' IN defects) AS order_after_ship,
    count(*) FILTER ('Unexpected Category' IN defects) AS unexpected_category,
    count(*) FILTER ('Postal Code Length' IN defects) AS postal_length
FROM {audited_lines}
GROUP BY received_day
