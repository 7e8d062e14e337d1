-- The fact joined to its five dimensions, without the surrogate key.
SELECT order_id, line_no, t.time_id, t.order_date, t.year, t.month, t.day, customer_id, customer_name, gender,
       product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name,
       quantity_ordered, total_sales
FROM ${named_sales} s
JOIN ${load_time_dimension} t USING (order_id)
LEFT JOIN customer_master USING (customer_id)
