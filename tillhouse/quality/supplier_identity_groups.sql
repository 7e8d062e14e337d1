WITH RECURSIVE names AS (
    SELECT DISTINCT supplier_id,
           nullif(regexp_replace(trim(lower(strip_accents(supplier_name)), ' '), ' +', ' ', 'g'), '') AS name
    FROM (
        SELECT supplier_id, supplier_name FROM product_master
        UNION SELECT supplier_id, supplier_name FROM product_staging
    ) WHERE supplier_id IS NOT NULL
), reach AS (
    SELECT supplier_id, supplier_id AS other FROM names
    UNION
    SELECT r.supplier_id, b.supplier_id FROM reach r JOIN names a ON a.supplier_id = r.other JOIN names b USING (name)
)
SELECT r.supplier_id, min(other) AS group_id, count(DISTINCT other) AS group_size, min(name) AS group_name
FROM reach r JOIN names n ON n.supplier_id = r.other
GROUP BY r.supplier_id
