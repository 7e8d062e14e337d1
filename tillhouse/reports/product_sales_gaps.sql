WITH days AS (
    SELECT *, order_date - row_number() OVER (PARTITION BY product_id ORDER BY order_date)::INT AS run
    FROM (SELECT DISTINCT product_id, order_date FROM order_lines WHERE quantity_ordered > 0 AND order_date IS NOT NULL)
), runs AS (
    SELECT product_id, count(*) AS length, min(order_date) AS first_day, max(order_date) AS last_day,
           lead(min(order_date)) OVER (PARTITION BY product_id ORDER BY run) - max(order_date) - 1 AS gap
    FROM days GROUP BY product_id, run
)
SELECT product_id, coalesce(sum(length), 0)::BIGINT AS selling_days, min(first_day) AS first_sale,
       max(last_day) AS last_sale, coalesce(max(length), 0)::INT AS longest_streak,
       coalesce(max(gap), 0)::INT AS longest_gap,
       first(last_day + 1 ORDER BY gap DESC, last_day) FILTER (gap > 0) AS gap_start
FROM product_master LEFT JOIN runs USING (product_id)
GROUP BY product_id
