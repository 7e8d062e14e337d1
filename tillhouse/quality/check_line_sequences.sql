SELECT order_id, max(line_no) AS highest_line_no, max(line_no) - count(*) AS missing_lines
FROM (SELECT order_id, line_no FROM order_lines UNION SELECT order_id, line_no FROM transaction_feed)
WHERE order_id IS NOT NULL AND line_no > 0
GROUP BY order_id
HAVING missing_lines > 0
