SELECT *, ${100 * (current_revenue - previous_revenue) / previous_revenue} AS revenue_volatility
FROM (
    SELECT store_id, store_name, supplier_id, supplier_name, year, month, sum(total_sales) AS current_revenue,
           lag(sum(total_sales)) OVER (PARTITION BY store_id, supplier_id ORDER BY year, month) AS previous_revenue
    FROM ${named_sales}
    WHERE store_id IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
)
