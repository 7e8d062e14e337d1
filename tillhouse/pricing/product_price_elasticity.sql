SELECT product_id, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
       regr_intercept(ln(quantity_ordered), ln(unit_price)) AS intercept,
       regr_slope(ln(quantity_ordered), ln(unit_price)) AS elasticity
FROM ${revenue_at_dated_prices}
WHERE order_date IS NOT NULL AND quantity_ordered > 0 AND unit_price > 0
GROUP BY product_id
HAVING line_count >= 30 AND price_count >= 2
