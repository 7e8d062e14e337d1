SELECT product_id, product_name, season, sum(total_sales) AS total_sales FROM ${named_sales} GROUP BY ALL
