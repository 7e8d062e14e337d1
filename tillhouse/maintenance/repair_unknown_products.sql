SELECT order_id, line_no, product_id, quantity_ordered, product_name, product_price, store_id, supplier_id,
       (quantity_ordered::DECIMAL(20, 0) * product_price)::DECIMAL(20, 2) AS total_sales,
       CASE WHEN stage_no IS NULL THEN 'unresolved' ELSE 'repaired' END AS status
FROM order_lines LEFT JOIN ${usable_changes} c USING (product_id)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master)
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY stage_no) = 1
