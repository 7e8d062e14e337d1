WITH earners AS (
    SELECT year, product_id, sum(total_sales) AS revenue FROM ${named_sales} GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS cumulative_revenue,
           sum(revenue) OVER (PARTITION BY year) AS total
    FROM earners WINDOW best_first AS (PARTITION BY year ORDER BY revenue DESC, product_id)
)
SELECT year, product_id, place, revenue, cumulative_revenue, ${100 * cumulative_revenue / total} AS cumulative_pct,
       CASE WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
