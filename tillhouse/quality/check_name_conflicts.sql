WITH members AS (
    SELECT 'store' AS dimension, store_id AS member_id, store_name AS member_name, product_id FROM product_master
    UNION ALL SELECT 'supplier', supplier_id, supplier_name, product_id FROM product_master
)
SELECT dimension, member_id, member_name, count(DISTINCT product_id) AS product_count, count(order_id) AS line_count
FROM members LEFT JOIN order_lines USING (product_id)
WHERE member_id IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY dimension, member_id) > 1
