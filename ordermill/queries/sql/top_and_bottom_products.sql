WITH mart AS (FROM {mart_products_by_state})
SELECT state, 'top' AS side, rank_top AS rank, product_id, product_name, total_sales
FROM mart
WHERE rank_top <= 5
UNION ALL
SELECT state, 'bottom', rank_bottom, product_id, product_name, total_sales
FROM mart
WHERE rank_bottom <= 5
