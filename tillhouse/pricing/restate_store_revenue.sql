WITH states AS (SELECT * REPLACE (coalesce(valid_from, '-infinity'::DATE) AS valid_from) FROM ${product_states}),
latest AS (SELECT * FROM states QUALIFY valid_from = max(valid_from) OVER (PARTITION BY product_id)),
valued AS (
    SELECT s.store_id AS sold_by, n.store_id AS listed_by, year(order_date)::INT AS year,
           quantity_ordered::DECIMAL(20, 0) * s.product_price AS amount
    FROM order_lines l
    ASOF JOIN states s ON s.product_id = l.product_id AND l.order_date >= s.valid_from
    JOIN latest n ON n.product_id = l.product_id
    WHERE amount IS NOT NULL
)
SELECT store_id, year, sum(sold) AS revenue_as_sold, sum(restated) AS revenue_restated
FROM (
    SELECT sold_by AS store_id, year, amount AS sold, 0 AS restated FROM valued
    UNION ALL SELECT listed_by, year, 0, amount FROM valued
)
GROUP BY ALL
