SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL AND quantity_ordered > 0
