SELECT f.* EXCLUDE (received_at), c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id),
       (quantity_ordered::DECIMAL(20, 0) * product_price)::DECIMAL(20, 2) AS total_sales
FROM transaction_feed f
LEFT JOIN customer_master c ON c.customer_id = f.customer_id
LEFT JOIN product_master p ON p.product_id = f.product_id
