SELECT year AS sales_year, month AS sales_month, day_type AS sales_day_type,
       row_number() OVER (
           PARTITION BY year, month, day_type ORDER BY sum(total_sales) DESC NULLS LAST, product_name NULLS FIRST
       )::INT AS place,
       product_name, sum(total_sales) AS total_revenue
FROM ${named_sales}
GROUP BY year, month, day_type, product_name
QUALIFY place <= 5
