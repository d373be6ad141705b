WITH combinations AS (
    SELECT city, postal_code, country, state, region FROM staged_orders
    UNION
    SELECT city, postal_code, country, state, region FROM dim_geography
), contested AS (
    SELECT *, count(*) OVER (PARTITION BY city, postal_code) AS variants
    FROM combinations
    WHERE city IS NOT NULL AND postal_code IS NOT NULL
    QUALIFY variants > 1
)
SELECT
    c.*,
    count(geography_sk) > 0 AS in_dimension,
    count(row_id) AS staged_rows,
    coalesce(sum(sales), 0) AS staged_sales
FROM contested c
LEFT JOIN dim_geography g
    ON [g.city, g.postal_code, g.country, g.state, g.region]
        IS NOT DISTINCT FROM [c.city, c.postal_code, c.country, c.state, c.region]
LEFT JOIN staged_orders s
    ON [s.city, s.postal_code, s.country, s.state, s.region]
        IS NOT DISTINCT FROM [c.city, c.postal_code, c.country, c.state, c.region]
GROUP BY ALL
