WITH numbers AS (
    SELECT order_id, order_date - DATE '1970-01-01' AS order_date, product_id,
           quantity_ordered::BIGINT AS quantity_ordered, customer_id, time_id, line_no::BIGINT AS line_no
    FROM transaction_feed
), frequencies AS (
    SELECT column_name, value, count(*) AS n,
           CASE WHEN column_name = 'order_date' THEN (DATE '1970-01-01' + value::INT)::VARCHAR
                ELSE value::VARCHAR END AS shown
    FROM numbers UNPIVOT (value FOR column_name IN (COLUMNS(*))) GROUP BY column_name, value
), profiled AS (
    SELECT unnest(['order_id', 'order_date', 'product_id', 'quantity_ordered', 'customer_id', 'time_id', 'line_no'])
               AS column_name, count(*) AS row_count
    FROM transaction_feed
)
SELECT column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_count, count(value) AS distinct_count,
       arg_min(shown, value) AS min_value, arg_max(shown, value) AS max_value,
       first(shown ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM profiled LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, row_count
