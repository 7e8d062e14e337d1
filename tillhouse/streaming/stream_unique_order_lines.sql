WITH arrivals AS (
    SELECT DISTINCT arrival_no, f.order_id, f.line_no, l.order_id IS NOT NULL AS booked,
           min(arrival_no) OVER (PARTITION BY f.order_id, f.line_no) AS earliest
    FROM transaction_feed f LEFT JOIN order_lines l ON l.order_id = f.order_id AND l.line_no = f.line_no
)
SELECT arrival_no, order_id, line_no,
       CASE WHEN order_id IS NULL OR line_no IS NULL THEN 'null_key' WHEN booked THEN 'already_booked'
            WHEN arrival_no > earliest THEN 'duplicate' ELSE 'loaded' END AS status,
       CASE WHEN status IN ('loaded', 'duplicate') THEN earliest END AS loaded_arrival_no
FROM arrivals
