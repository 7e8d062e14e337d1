SELECT DISTINCT customer_id, customer_name, gender
FROM ${named_sales} s LEFT JOIN customer_master USING (customer_id)
WHERE customer_id IS NOT NULL
