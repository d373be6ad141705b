WITH RECURSIVE traits AS (
    SELECT DISTINCT
        customer_id,
        regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name,
        postal_code
    FROM staged_orders
    WHERE trim(customer_name, ' ') != '' AND trim(postal_code, ' ') != ''
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM staged_orders WHERE customer_id IS NOT NULL
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable
    JOIN traits ours ON ours.customer_id = reachable.other_id
    JOIN traits theirs USING (name, postal_code)
    WHERE theirs.customer_id IS NOT NULL
)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
