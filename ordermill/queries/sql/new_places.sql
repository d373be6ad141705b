-- The places that a dimension load adds, under one possible choice of surrogate keys.
SELECT
    (SELECT coalesce(max(geography_sk), 0) FROM dim_geography)
        + row_number() OVER (ORDER BY city, postal_code) AS geography_sk,
    *
FROM (
    SELECT country, state, city, postal_code, region
    FROM staged_orders ANTI JOIN dim_geography USING (city, postal_code)
    WHERE city IS NOT NULL AND postal_code IS NOT NULL
    GROUP BY country, state, city, postal_code, region
    QUALIFY row_number() OVER (
        PARTITION BY city, postal_code ORDER BY count(*) DESC, country, state, region
    ) = 1
)
