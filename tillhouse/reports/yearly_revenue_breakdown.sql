WITH details AS (
    SELECT store_name, supplier_name, product_name, year,
           sum(total_sales) AS revenue, sum(quantity_ordered)::BIGINT AS units
    FROM ${named_sales}
    WHERE store_id IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(store_name, 'All Stores') AS store, coalesce(supplier_name, 'All Suppliers') AS supplier,
       coalesce(product_name, 'All Products') AS product, year, revenue AS total_revenue, units AS total_units_sold,
       ${revenue / units} AS avg_price_per_unit,
       ${100 * revenue / sum(revenue) OVER (PARTITION BY store_name, year)} AS pct_of_store_revenue
FROM details
