WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS order_count,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
