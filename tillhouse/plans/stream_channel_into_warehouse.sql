WITH both_channels AS MATERIALIZED (
    FROM order_lines
    UNION ALL
    SELECT order_id, order_date, product_id, quantity_ordered, customer_id, time_id, 1
    FROM ${stream_load_transaction_files} loaded ANTI JOIN ${named_sales} booked USING (order_id)
)
FROM (WITH order_lines AS (FROM both_channels) FROM ${store_quarterly_sales})
