WITH items AS ${basket_items}
SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS approx_count,
       sum(count(*)) OVER ()::BIGINT AS total_pairs
FROM items a JOIN items b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY 1, 2
QUALIFY 5000 * approx_count >= total_pairs
