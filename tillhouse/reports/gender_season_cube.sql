SELECT grouping(store_id, gender, season)::INT AS total_mask, store_id, gender, season,
       sum(total_sales) AS total_revenue, sum(quantity_ordered)::BIGINT AS total_units_sold,
       count(DISTINCT customer_id) AS unique_customers
FROM ${named_sales} s LEFT JOIN customer_master USING (customer_id)
GROUP BY CUBE (store_id, gender, season)
HAVING count(*) > 0
