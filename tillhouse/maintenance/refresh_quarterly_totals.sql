SELECT store_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       sum(total_sales) FILTER (origin = 'booked') AS revenue_before, sum(total_sales) AS quarterly_revenue,
       sum(quantity_ordered)::BIGINT AS units_sold, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (origin = 'feed') AS added_lines
FROM ${unnumbered_extended_fact}
WHERE store_id IS NOT NULL
GROUP BY ALL
