SELECT store_id, store_name, supplier_id, supplier_name, product_name, sum(total_sales) AS total_sales
FROM ${named_sales}
WHERE store_id IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY ALL
