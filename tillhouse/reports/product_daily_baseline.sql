SELECT product_id, count(*) AS days_with_sales, avg(units) AS avg_daily_units, stddev_pop(units) AS stddev_units,
       avg(revenue) AS avg_daily_revenue, stddev_pop(revenue) AS stddev_revenue
FROM (
    SELECT product_id, order_date, sum(quantity_ordered) AS units, sum(total_sales) AS revenue
    FROM ${named_sales} GROUP BY ALL
)
GROUP BY ALL
