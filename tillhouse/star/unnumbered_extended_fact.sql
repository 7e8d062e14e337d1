-- The fact after the feed has been appended, without the surrogate key.
SELECT order_id, line_no, order_date, customer_id, product_id, supplier_id, store_id, quantity_ordered,
       total_sales, origin
FROM (
    SELECT *, 'booked' AS origin FROM ${named_sales}
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM ${first_loadable_arrivals} f ANTI JOIN order_lines USING (order_id, line_no)
)
