WITH history AS (
    SELECT product_id, order_date, sum(quantity_ordered) AS units FROM order_lines
    WHERE order_date IS NOT NULL AND quantity_ordered IS NOT NULL GROUP BY ALL
), baseline AS (SELECT product_id, count(*) AS n, sum(units) AS s, sum(units * units) AS q FROM history GROUP BY ALL),
days AS (
    SELECT product_id, order_date, sum(quantity_ordered)::BIGINT AS daily_units
    FROM (SELECT DISTINCT * FROM transaction_feed) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT days.*,
       ((n * daily_units - s) / nullif(sqrt(n * q - s * s), 0))::DECIMAL(38, 11)::DECIMAL(38, 2) AS units_z_score,
       CASE WHEN units_z_score >= 3 THEN 'CRITICAL SPIKE' WHEN units_z_score >= 2 THEN 'HIGH SPIKE'
            ELSE 'MODERATE SPIKE' END AS spike_category
FROM days JOIN baseline USING (product_id)
WHERE units_z_score >= 1.5
