WITH returns AS (
    SELECT customer_id, product_id, order_date, (-sum(quantity_ordered))::BIGINT AS returned_units
    FROM order_lines WHERE quantity_ordered < 0 GROUP BY ALL
), balances AS (
    SELECT r.*, (-sum(quantity_ordered) FILTER (quantity_ordered < 0))::BIGINT AS returned_to_date,
           coalesce(sum(quantity_ordered) FILTER (quantity_ordered > 0), 0)::BIGINT AS bought_to_date,
           min(r.order_date - l.order_date) FILTER (quantity_ordered > 0)::INT AS days_since_purchase
    FROM returns r JOIN order_lines l USING (customer_id, product_id)
    WHERE l.order_date <= r.order_date
    GROUP BY ALL
)
SELECT *, CASE WHEN days_since_purchase IS NULL THEN 'never_bought'
               WHEN returned_to_date > bought_to_date THEN 'over_returned' ELSE 'covered' END AS status
FROM balances
