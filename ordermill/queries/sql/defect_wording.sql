-- The ten kinds of defect with their descriptions and suggested handling.
SELECT
    *,
    CASE defect_type
        WHEN 'Duplicate Rows' THEN 'Remove Duplicate Rows'
        WHEN 'Special Duplicates' THEN 'Remove Duplicate Row and share with customer'
        WHEN 'Missing Values' THEN 'Keep but share with customer to fill if available'
        WHEN 'Invalid Dates' THEN 'Fix Format'
        WHEN 'Postal Code Length' THEN 'Fix Format'
        ELSE 'Remove Row and share with customer'
    END AS suggestion
FROM (VALUES
    ('Duplicate Rows', 'Extra duplicate rows based on order_id and product_id'),
    ('Special Duplicates', 'Duplicate rows considering order_id, product_id, and sales'),
    ('Missing Values', 'Mandatory columns missing values'),
    ('Negative quantitys', 'Sales quantity is negative'),
    ('Quantity-Profit Logic', 'Quantity negative while profit positive'),
    ('quantity-Sales Logic', 'Quantity is zero but sales > 0'),
    ('Invalid Dates', 'Dates are not in correct format (DD-MM-YYYY)'),
    ('Order Date After Delivery Date', 'Order date occurs after ship/delivery date'),
    ('Unexpected Category', 'Category is not in the expected set'),
    ('Postal Code Length', 'Postal code is not 5 digits')
) wording (defect_type, description)
