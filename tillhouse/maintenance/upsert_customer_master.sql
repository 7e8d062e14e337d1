WITH winners AS (SELECT customer_id, customer_name, gender FROM ${load_customer_master} WHERE reason IS NULL)
SELECT w.*, CASE WHEN m.customer_id IS NULL THEN 'inserted'
                 WHEN w.customer_name IS DISTINCT FROM m.customer_name OR w.gender IS DISTINCT FROM m.gender
                 THEN 'updated' ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN customer_master m ON m.customer_id = w.customer_id
UNION ALL
SELECT *, 'kept' FROM customer_master ANTI JOIN winners USING (customer_id)
