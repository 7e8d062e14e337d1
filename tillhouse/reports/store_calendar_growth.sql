WITH sales AS (SELECT *, year * 4 + quarter - 1 AS q FROM ${named_sales} WHERE store_id IS NOT NULL),
calendar AS (SELECT store_id, unnest(generate_series(min(q), max(q))) AS q FROM sales GROUP BY store_id),
quarters AS (
    SELECT store_id, q, count(order_id) AS line_count, coalesce(sum(total_sales), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (store_id, q) GROUP BY ALL
)
SELECT n.store_id, (n.q // 4)::INT AS year, (n.q % 4 + 1)::INT AS quarter, n.line_count, n.revenue,
       p.revenue AS previous_revenue, y.revenue AS year_ago_revenue,
       ${100 * (n.revenue - p.revenue) / p.revenue} AS revenue_growth_pct,
       ${100 * (n.revenue - y.revenue) / y.revenue} AS yoy_growth_pct
FROM quarters n
LEFT JOIN quarters p ON p.store_id = n.store_id AND p.q = n.q - 1
LEFT JOIN quarters y ON y.store_id = n.store_id AND y.q = n.q - 4
