WITH sales AS (SELECT * FROM ${named_sales} WHERE store_id IS NOT NULL),
days AS (
    SELECT store_id, order_date AS day, sum(total_sales) AS daily_revenue,
           sum(sum(total_sales)) OVER (PARTITION BY store_id, year ORDER BY order_date) AS ytd_revenue
    FROM sales GROUP BY store_id, year, order_date
), reaching AS (SELECT *, order_date + age::INT AS day FROM (SELECT *, unnest(range(28)) AS age FROM sales))
SELECT store_id, day AS order_date, daily_revenue, sum(total_sales) FILTER (age < 7) AS revenue_7d,
       sum(total_sales) AS revenue_28d, ytd_revenue, count(DISTINCT customer_id) AS customers_28d
FROM days JOIN reaching USING (store_id, day)
GROUP BY store_id, day, daily_revenue, ytd_revenue
