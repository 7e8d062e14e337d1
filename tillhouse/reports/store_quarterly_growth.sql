SELECT *, ${100 * (current_revenue - previous_revenue) / previous_revenue} AS growth_rate
FROM (
    SELECT store_id, store_name, quarter, sum(total_sales) AS current_revenue,
           lag(sum(total_sales)) OVER (PARTITION BY store_id ORDER BY quarter) AS previous_revenue
    FROM ${named_sales}
    WHERE year = 2019 AND store_id IS NOT NULL
    GROUP BY 1, 2, 3
)
