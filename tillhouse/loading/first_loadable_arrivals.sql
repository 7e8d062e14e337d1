SELECT * FROM ${screened_feed}
WHERE flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY arrival_no) = 1
