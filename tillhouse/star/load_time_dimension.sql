SELECT order_id, time_id, order_date, year, month, day(order_date)::INT AS day
FROM ${named_sales}
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
