SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, sum(total_sales) AS revenue
FROM ${named_sales}
WHERE customer_id IS NOT NULL AND quantity_ordered > 0 AND product_price > 0
GROUP BY customer_id
