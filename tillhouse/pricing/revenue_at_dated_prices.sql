SELECT order_id, line_no, order_date, l.product_id, quantity_ordered,
       coalesce(c.product_price, p.product_price) AS unit_price, valid_from AS price_from,
       (quantity_ordered::DECIMAL(20, 0) * unit_price)::DECIMAL(20, 2) AS total_sales,
       (quantity_ordered::DECIMAL(20, 0) * p.product_price)::DECIMAL(20, 2) AS master_sales
FROM order_lines l
LEFT JOIN product_master p ON p.product_id = l.product_id
ASOF LEFT JOIN ${last_change_per_day} c ON c.product_id = l.product_id AND order_date >= valid_from
