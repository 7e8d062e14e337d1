-- What a compacted wide table must hold; its number of files is open.
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       sum(quantity_ordered)::BIGINT AS units, sum(total_sales) AS revenue
FROM ${screened_feed} GROUP BY ALL
