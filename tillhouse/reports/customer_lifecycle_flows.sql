WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0
), spaced AS (
    SELECT *, date_diff('month', lag(month) OVER w, month) AS since,
           date_diff('month', month, lead(month) OVER w) AS until
    FROM visits WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM visits)
SELECT month, count(customer_id) AS active_customers, count(customer_id) FILTER (since IS NULL) AS new_customers,
       count(*) FILTER (since = 1) AS retained_customers, count(*) FILTER (since > 1) AS returning_customers,
       (SELECT count(*) FROM spaced WHERE month + INTERVAL 1 MONTH = c.month AND until IS DISTINCT FROM 1)
           AS lapsed_customers
FROM calendar c LEFT JOIN spaced USING (month)
GROUP BY month
