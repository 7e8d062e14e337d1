SELECT sales_month, sales_day_type, product_name, total_revenue
FROM ${top_products_per_month}
WHERE sales_year = 2019
ORDER BY sales_month, sales_day_type, place
LIMIT 5
