SELECT arrival_no, order_date, f.product_id, quantity_ordered,
       coalesce(c.product_price, p.product_price) AS unit_price, stage_no,
       (quantity_ordered::DECIMAL(20, 0) * unit_price)::DECIMAL(20, 2) AS total_sales
FROM (SELECT DISTINCT * FROM transaction_feed) f
LEFT JOIN product_master p ON p.product_id = f.product_id
ASOF LEFT JOIN ${last_change_per_day} c ON c.product_id = f.product_id AND order_date >= valid_from
