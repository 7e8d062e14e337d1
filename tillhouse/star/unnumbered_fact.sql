-- The fact without its surrogate key, which may be assigned in any order.
SELECT order_id, line_no, customer_id, product_id, supplier_id, store_id, quantity_ordered, total_sales
FROM ${named_sales}
