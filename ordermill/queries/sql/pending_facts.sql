-- The facts that are added once the dimensions have caught up with staging, with their members.
WITH
    all_customers AS (FROM dim_customer UNION ALL BY NAME FROM {new_customers}),
    all_products AS (FROM dim_product UNION ALL BY NAME FROM {new_products}),
    all_places AS (FROM dim_geography UNION ALL BY NAME FROM {new_places})
FROM (
    WITH
        dim_customer AS (FROM all_customers),
        dim_product AS (FROM all_products),
        dim_geography AS (FROM all_places)
    FROM {load_sales_fact}
)
JOIN all_customers USING (customer_sk)
JOIN all_products USING (product_sk)
LEFT JOIN all_places USING (geography_sk)
