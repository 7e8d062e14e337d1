-- One row per sale, with its product's attributes and the one name of its store and supplier.
SELECT l.*, p.product_name, p.product_price, p.store_id, p.supplier_id,
       (SELECT min(store_name) FROM product_master WHERE store_id = p.store_id) AS store_name,
       (SELECT min(supplier_name) FROM product_master WHERE supplier_id = p.supplier_id) AS supplier_name,
       (l.quantity_ordered::DECIMAL(20, 0) * p.product_price)::DECIMAL(20, 2) AS total_sales,
       year(l.order_date)::INT AS year, quarter(l.order_date)::INT AS quarter, month(l.order_date)::INT AS month,
       CASE WHEN isodow(l.order_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       ['Winter', 'Spring', 'Summer', 'Fall'][month(l.order_date) % 12 // 3 + 1] AS season
FROM order_lines l JOIN product_master p USING (product_id)
WHERE l.order_date IS NOT NULL
