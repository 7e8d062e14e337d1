WITH changes AS (
    SELECT product_id, valid_from AS changed_on,
           lag(product_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS old_price,
           product_price AS new_price
    FROM ${product_states}
    QUALIFY old_price <> new_price
), measured AS (
    SELECT c.*, coalesce(sum(quantity_ordered) FILTER (order_date < changed_on), 0)::BIGINT AS units_before,
           coalesce(sum(quantity_ordered) FILTER (order_date >= changed_on), 0)::BIGINT AS units_after
    FROM changes c LEFT JOIN order_lines l
      ON l.product_id = c.product_id AND quantity_ordered > 0 AND order_date BETWEEN changed_on - 28 AND changed_on + 27
    GROUP BY ALL
), span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM order_lines),
observed AS (
    SELECT m.*,
           len([n FOR n IN range(-28, 0) IF changed_on + n::INT BETWEEN first_day AND last_day])::INT AS days_before,
           len([n FOR n IN range(28) IF changed_on + n::INT BETWEEN first_day AND last_day])::INT AS days_after
    FROM measured m, span
)
SELECT *, ${100 * (new_price - old_price) / old_price} AS price_change_pct,
       CASE WHEN days_before + days_after = 56 THEN ${100 * (units_after - units_before) / units_before} END
           AS units_change_pct
FROM observed
