SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(15 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(*) FILTER (order_date < received_at::DATE) AS late_rows,
       count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM product_master)) AS unknown_products,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_master)) AS unknown_customers,
       count(*) FILTER (flaw = 'incomplete') AS incomplete_rows
FROM (SELECT *, unnest(range(4)) AS step FROM ${screened_feed})
GROUP BY 1
