SELECT level::INT AS level,
       CASE WHEN level >= 4 THEN 'All Stores' ELSE store_name END AS store,
       CASE WHEN level >= 3 THEN 'All Suppliers' ELSE supplier_name END AS supplier,
       CASE WHEN level >= 2 THEN 'All Products' ELSE product_name END AS product,
       CASE WHEN level = 0 THEN year END AS year,
       sum(total_sales) AS total_revenue, sum(quantity_ordered)::BIGINT AS total_units_sold
FROM (SELECT *, unnest(range(5)) AS level FROM ${named_sales})
WHERE store_id IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
