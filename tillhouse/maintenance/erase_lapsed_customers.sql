WITH lapsed AS (
    SELECT customer_id, true AS erased FROM order_lines ANTI JOIN transaction_feed USING (customer_id)
    GROUP BY customer_id
    HAVING max(order_date) < DATE '2019-01-01'
)
SELECT w.* REPLACE (
    CASE WHEN erased IS NULL THEN w.customer_id END AS customer_id,
    CASE WHEN erased IS NULL THEN customer_name END AS customer_name,
    CASE WHEN erased IS NULL THEN gender END AS gender
)
FROM ${backfill_wide_table} w LEFT JOIN lapsed ON lapsed.customer_id = w.customer_id
