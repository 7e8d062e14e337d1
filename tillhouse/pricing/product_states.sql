-- Each product's master row, without a date, and its last usable change of every day.
SELECT product_id, NULL::DATE AS valid_from, product_price, store_id FROM product_master
UNION ALL
SELECT product_id, valid_from, product_price, store_id FROM ${last_change_per_day}
