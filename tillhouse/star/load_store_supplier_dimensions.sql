WITH sales AS ${named_sales}
SELECT DISTINCT 'store' AS dimension, store_id AS member_id, store_name AS member_name,
       (SELECT count(DISTINCT store_name) FROM product_master WHERE store_id = s.store_id) AS name_count
FROM sales s WHERE store_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'supplier', supplier_id, supplier_name,
       (SELECT count(DISTINCT supplier_name) FROM product_master WHERE supplier_id = s.supplier_id)
FROM sales s WHERE supplier_id IS NOT NULL
