-- The scorecard, with the tables it reads replaced by what the delivered files load.
WITH product_master AS (SELECT * EXCLUDE (file_no, line_text, reason) FROM ${load_product_master} WHERE reason IS NULL),
customer_master AS (SELECT * EXCLUDE (file_no, line_text, reason) FROM ${load_customer_master} WHERE reason IS NULL),
order_lines AS (
    SELECT order_id, order_date, product_id, quantity_ordered, customer_id FROM ${stream_load_transaction_files}
)
SELECT * FROM ${store_quarterly_sales}
