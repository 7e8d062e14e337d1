SELECT DISTINCT product_id, product_name, product_price FROM ${named_sales}
