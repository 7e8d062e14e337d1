WITH totals AS (
    SELECT product_id, product_name, product_price AS current_price, year,
           sum(quantity_ordered) FILTER (quarter <= 2)::BIGINT AS u1, sum(total_sales) FILTER (quarter <= 2) AS r1,
           sum(quantity_ordered) FILTER (quarter > 2)::BIGINT AS u2, sum(total_sales) FILTER (quarter > 2) AS r2,
           sum(quantity_ordered)::BIGINT AS u, sum(total_sales) AS r
    FROM ${named_sales}
    GROUP BY ALL
)
SELECT product_id, product_name, current_price, year,
       u1 AS h1_units_sold, r1 AS h1_revenue, ${r1 / u1} AS h1_avg_price,
       u2 AS h2_units_sold, r2 AS h2_revenue, ${r2 / u2} AS h2_avg_price,
       u AS yearly_units_sold, r AS yearly_revenue, ${r / u} AS yearly_avg_price,
       ${100 * (u2 - u1) / u1} AS units_growth_pct, ${100 * (r2 - r1) / r1} AS revenue_growth_pct
FROM totals
