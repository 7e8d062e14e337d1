WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT order_id) OVER () AS all_baskets
    FROM ${basket_items}
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_baskets,
       a.baskets AS product_baskets, b.baskets AS other_baskets, count(*) / a.all_baskets AS support,
       count(*) / a.baskets AS confidence, confidence * a.all_baskets / b.baskets AS lift
FROM items a JOIN items b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 5
