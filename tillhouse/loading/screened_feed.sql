-- Every feed row with its value, and what keeps it from being loaded whatever its key.
SELECT f.*, p.store_id, p.supplier_id,
       (f.quantity_ordered::DECIMAL(20, 0) * p.product_price)::DECIMAL(20, 2) AS total_sales,
       CASE WHEN f.order_id IS NULL OR f.line_no IS NULL OR f.order_date IS NULL OR f.product_id IS NULL
                 OR f.quantity_ordered IS NULL OR f.time_id IS NULL THEN 'incomplete'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN abs(total_sales) >= 100000000 THEN 'overflow' END AS flaw
FROM transaction_feed f LEFT JOIN product_master p ON p.product_id = f.product_id
