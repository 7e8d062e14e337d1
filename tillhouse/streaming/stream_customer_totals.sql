SELECT arrival_no, customer_id, year(order_date)::INT AS year, total_sales, count(*) OVER so_far AS running_lines,
       sum(coalesce(quantity_ordered, 0)) OVER so_far::BIGINT AS running_units,
       sum(coalesce(total_sales, 0)) OVER so_far AS running_revenue
FROM (SELECT DISTINCT * FROM ${screened_feed})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id, year(order_date) ORDER BY arrival_no)
