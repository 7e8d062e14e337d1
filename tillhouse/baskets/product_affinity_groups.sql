WITH RECURSIVE links AS (
    SELECT product_id, other_product_id FROM ${basket_association_rules}
    WHERE 20 * pair_baskets >= greatest(product_baskets, other_baskets)
), products AS (SELECT DISTINCT product_id FROM ${basket_items}),
reach AS (
    SELECT product_id AS origin, product_id FROM products
    WHERE product_id NOT IN (SELECT product_id FROM links WHERE other_product_id < product_id)
    UNION
    SELECT origin, other_product_id FROM reach JOIN links USING (product_id) WHERE other_product_id > origin
), grouped AS (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE product_id = g.product_id) AS link_count
FROM grouped g
