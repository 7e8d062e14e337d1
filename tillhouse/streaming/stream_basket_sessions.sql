WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY order_id ORDER BY received_at) + INTERVAL 30 MINUTE
               AS opens
    FROM (SELECT DISTINCT * FROM ${screened_feed}) WHERE order_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY received_at) AS session_no FROM paused
)
SELECT order_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS row_count,
       list_sort(list_distinct(list(product_id))) AS product_ids, sum(total_sales) AS revenue
FROM numbered GROUP BY order_id, session_no
