WITH states AS (
    SELECT * FROM product_master
    UNION ALL BY NAME
    (SELECT * FROM ${usable_changes} QUALIFY stage_no = max(stage_no) OVER (PARTITION BY product_id, valid_from))
), kept AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR product_price IS DISTINCT FROM lag(product_price) OVER w
         OR store_id IS DISTINCT FROM lag(store_id) OVER w OR supplier_id IS DISTINCT FROM lag(supplier_id) OVER w
)
SELECT product_id, row_number() OVER w::INT AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(product_id) OVER w IS NULL AS is_current, product_price, store_id, supplier_id
FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
