-- Every customer with facts, ranked by exact sales within the segment.
SELECT
    customer_id,
    customer_name,
    segment,
    sum(sales) AS total_sales,
    dense_rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS FIRST)
        AS rank_in_segment
FROM fact_sales_order JOIN dim_customer USING (customer_sk)
GROUP BY customer_id, customer_name, segment
