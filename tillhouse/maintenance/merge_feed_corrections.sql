WITH winners AS (
    SELECT * EXCLUDE (arrival_no, received_at), arrival_no FROM transaction_feed
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY arrival_no DESC) = 1
)
SELECT w.*, CASE WHEN l.order_id IS NULL THEN 'inserted'
                 WHEN (w.order_date, w.product_id, w.quantity_ordered, w.customer_id, w.time_id) IS DISTINCT FROM
                      (l.order_date, l.product_id, l.quantity_ordered, l.customer_id, l.time_id)
                 THEN 'updated' ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN order_lines l ON l.order_id = w.order_id AND l.line_no = w.line_no
UNION ALL
SELECT *, NULL, 'unchanged' FROM order_lines ANTI JOIN winners USING (order_id, line_no)
