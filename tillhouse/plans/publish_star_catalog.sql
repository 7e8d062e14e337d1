UNPIVOT (
    SELECT count(DISTINCT customer_id) AS dim_customer, count(DISTINCT product_id) AS dim_product,
           count(DISTINCT supplier_id) AS dim_supplier, count(DISTINCT store_id) AS dim_store,
           count(DISTINCT order_id) AS dim_time, count(*) AS fact_sales,
           count(DISTINCT (store_id, year, quarter)) FILTER (store_id IS NOT NULL) AS store_quarterly_sales
    FROM ${named_sales}
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
