SELECT
    dimension, candidates, known, inserted,
    candidates - known - inserted AS rejected,
    rows_before + inserted AS rows_after
FROM (
    SELECT
        'customer' AS dimension,
        (SELECT count(DISTINCT [customer_id]) FROM staged_orders)
            AS candidates,
        (SELECT count(*) FROM (
            SELECT customer_id FROM staged_orders
            INTERSECT
            SELECT customer_id FROM dim_customer
        )) AS known,
        (SELECT count(*) FROM {new_customers}) AS inserted,
        (SELECT count(*) FROM dim_customer) AS rows_before
    UNION ALL
    SELECT
        'product' AS dimension,
        (SELECT count(DISTINCT [product_id]) FROM staged_orders)
            AS candidates,
        (SELECT count(*) FROM (
            SELECT product_id FROM staged_orders
            INTERSECT
            SELECT product_id FROM dim_product
        )) AS known,
        (SELECT count(*) FROM {new_products}) AS inserted,
        (SELECT count(*) FROM dim_product) AS rows_before
    UNION ALL
    SELECT
        'geography' AS dimension,
        (SELECT count(DISTINCT [country, state, city, postal_code, region]) FROM staged_orders)
            AS candidates,
        (SELECT count(*) FROM (
            SELECT country, state, city, postal_code, region FROM staged_orders
            INTERSECT
            SELECT country, state, city, postal_code, region FROM dim_geography
        )) AS known,
        (SELECT count(*) FROM {new_places}) AS inserted,
        (SELECT count(*) FROM dim_geography) AS rows_before
)
