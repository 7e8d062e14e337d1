WITH days AS (
    SELECT product_id, order_date, sum(quantity_ordered)::BIGINT AS daily_units, sum(total_sales) AS daily_revenue
    FROM ${revenue_at_dated_prices}
    WHERE order_date IS NOT NULL AND quantity_ordered > 0 AND unit_price > 0
    GROUP BY ALL
), compared AS (
    SELECT *,
           ${100 * (daily_units * count(*) OVER w - sum(daily_units) OVER w) / sum(daily_units) OVER w}
               AS units_pct_above_avg,
           ${100 * (daily_revenue * count(*) OVER w - sum(daily_revenue) OVER w) / sum(daily_revenue) OVER w}
               AS revenue_pct_above_avg
    FROM days WINDOW w AS (PARTITION BY product_id)
)
SELECT *, CASE WHEN units_pct_above_avg > revenue_pct_above_avg THEN 'Possible Discount Event'
               ELSE 'Possible Premium Sales' END AS price_pattern
FROM compared WHERE abs(units_pct_above_avg - revenue_pct_above_avg) > 10
