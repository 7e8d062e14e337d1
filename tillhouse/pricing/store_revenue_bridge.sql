WITH years AS (
    SELECT product_id, year(order_date)::INT AS year, sum(quantity_ordered) AS units, sum(total_sales) AS amount
    FROM ${revenue_at_dated_prices}
    WHERE order_date IS NOT NULL AND quantity_ordered > 0 AND unit_price > 0
    GROUP BY ALL
), earlier AS (SELECT product_id, year + 1 AS year, units AS old_units, amount AS old_amount FROM years),
compared AS (
    SELECT *, ${(100 * old_amount)::HUGEINT * (units - old_units) / 100 * old_units} AS volume
    FROM years FULL JOIN earlier USING (product_id, year)
)
SELECT store_id, year, coalesce(sum(old_amount), 0) AS previous_revenue, coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(amount - old_amount - volume), 0) AS price_effect,
       coalesce(sum(amount) FILTER (old_amount IS NULL), 0) AS new_products_effect,
       coalesce(-sum(old_amount) FILTER (amount IS NULL), 0) AS dropped_products_effect,
       coalesce(sum(amount), 0) AS revenue
FROM compared JOIN product_master USING (product_id)
WHERE store_id IS NOT NULL
  AND year > (SELECT year(min(order_date)) FROM order_lines) AND year <= (SELECT year(max(order_date)) FROM order_lines)
GROUP BY ALL
