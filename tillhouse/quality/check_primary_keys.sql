SELECT * FROM (
    SELECT 'feed_line' AS check_name, f.order_id, f.line_no,
           CASE WHEN f.order_id IS NULL OR f.line_no IS NULL THEN 'null_key'
                WHEN count(l.order_id) > 0 THEN 'already_booked' WHEN count(*) > 1 THEN 'duplicate' END AS problem,
           count(*) AS row_count,
           count(DISTINCT (f.order_date, f.product_id, f.quantity_ordered, f.customer_id, f.time_id)) AS version_count
    FROM transaction_feed f LEFT JOIN order_lines l ON l.order_id = f.order_id AND l.line_no = f.line_no
    GROUP BY f.order_id, f.line_no
) WHERE problem IS NOT NULL
UNION ALL
SELECT 'order_time', order_id, NULL, 'conflict', count(*), count(DISTINCT (time_id, order_date)) AS versions
FROM order_lines GROUP BY order_id HAVING versions > 1
