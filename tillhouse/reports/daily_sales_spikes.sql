-- Scores come from exact integer moments: z = (n x - sum) / sqrt(n sum_of_squares - sum^2).
WITH days AS (
    SELECT product_id, product_name, order_date, sum(quantity_ordered) AS u, sum(total_sales) AS daily_revenue,
           (100 * sum(total_sales))::HUGEINT AS c
    FROM ${named_sales}
    GROUP BY ALL
), moments AS (
    SELECT *, count(u) OVER w AS un, sum(u) OVER w AS us, sum(u * u) OVER w AS uq,
           count(c) OVER w AS cn, sum(c) OVER w AS cs, sum(c * c) OVER w AS cq
    FROM days WINDOW w AS (PARTITION BY product_id)
), scored AS (
    SELECT order_date, product_name, u::BIGINT AS daily_units, daily_revenue,
           ${us / un} AS avg_daily_units, ${cs / 100 * cn} AS avg_daily_revenue,
           ((un * u - us) / nullif(sqrt(un * uq - us * us), 0))::DECIMAL(38, 11)::DECIMAL(38, 2) AS units_z_score,
           ((cn * c - cs) / nullif(sqrt(cn * cq - cs * cs), 0))::DECIMAL(38, 11)::DECIMAL(38, 2) AS revenue_z_score,
           ${100 * (un * u - us) / us} AS units_pct_above_avg, ${100 * (cn * c - cs) / cs} AS revenue_pct_above_avg
    FROM moments
)
SELECT *,
       CASE least(floor(least(coalesce(units_z_score, 0), coalesce(revenue_z_score, 0))), 3)
            WHEN 3 THEN 'CRITICAL SPIKE' WHEN 2 THEN 'HIGH SPIKE' ELSE 'MODERATE SPIKE' END AS spike_category,
       CASE WHEN units_pct_above_avg - revenue_pct_above_avg > 10 THEN 'Possible Discount Event'
            WHEN units_pct_above_avg - revenue_pct_above_avg < -10 THEN 'Possible Premium Sales'
            ELSE 'Normal Price Range' END AS price_pattern
FROM scored
WHERE greatest(units_z_score, revenue_z_score) >= 1.5
