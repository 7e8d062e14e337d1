SELECT dimension, member_id, min(arrival_no) AS first_arrival_no, count(*) AS fact_count
FROM (
    SELECT arrival_no, unnest(['customer', 'product', 'supplier', 'store', 'time']) AS dimension,
           unnest([customer_id, product_id, supplier_id, store_id, order_id]) AS member_id
    FROM ${first_loadable_arrivals}
)
WHERE member_id IS NOT NULL
GROUP BY ALL
