WITH latest AS (
    SELECT * EXCLUDE (stage_no, valid_from) FROM ${usable_changes}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, stage_no DESC) = 1
), changed AS (SELECT * FROM latest EXCEPT SELECT * FROM product_master)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM product_master) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM product_master ANTI JOIN changed USING (product_id)
