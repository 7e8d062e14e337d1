SELECT store_id, order_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity_ordered)::BIGINT AS daily_units, sum(total_sales) AS daily_revenue
FROM ${first_loadable_arrivals}
WHERE store_id IS NOT NULL
GROUP BY ALL
