SELECT t.* EXCLUDE (file_no, line_text, reason), c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id),
       try_cast(quantity_ordered::DECIMAL(20, 0) * product_price AS DECIMAL(10, 2)) AS total_sales
FROM ${ingest_transaction_files} t
LEFT JOIN customer_master c ON c.customer_id = t.customer_id
LEFT JOIN product_master p ON p.product_id = t.product_id
WHERE reason IS NULL
  AND greatest(0, length(customer_name), length(product_name), length(supplier_name), length(store_name)) <= 100
  AND (product_price IS NULL OR total_sales IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_no, line_text) = 1
