SELECT year, regexp_replace(trim(lower(strip_accents(product_name)), ' '), ' +', ' ', 'g') AS folded_name,
       min(product_name) AS display_name, count(DISTINCT product_name) AS spelling_count,
       count(DISTINCT product_id) AS product_count,
       sum(total_sales) AS total_revenue, sum(quantity_ordered)::BIGINT AS total_units_sold
FROM ${named_sales}
GROUP BY ALL
