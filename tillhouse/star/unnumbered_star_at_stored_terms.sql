-- The star loaded from a wide table at dated terms, joined up and without the surrogate key.
WITH staged AS (
    SELECT l.*, c.stage_no
    FROM order_lines l
    ASOF LEFT JOIN ${last_change_per_day} c ON c.product_id = l.product_id AND order_date >= valid_from
    WHERE order_date IS NOT NULL
), wide AS (
    SELECT * FROM staged JOIN product_master USING (product_id) WHERE stage_no IS NULL
    UNION ALL BY NAME
    SELECT * FROM staged JOIN ${usable_changes} USING (stage_no, product_id)
), facts AS (
    SELECT *, first_value(order_date) OVER (PARTITION BY order_id ORDER BY line_no) AS opened
    FROM wide LEFT JOIN customer_master USING (customer_id)
    WHERE coalesce(product_name, supplier_name, store_name) IS NOT NULL
       OR coalesce(product_price, store_id, supplier_id) IS NOT NULL
)
SELECT order_id, line_no, first_value(time_id) OVER (PARTITION BY order_id ORDER BY line_no) AS time_id,
       opened AS order_date, year(opened)::INT AS year, month(opened)::INT AS month, day(opened)::INT AS day,
       customer_id, customer_name, gender, product_id,
       first_value(product_name) OVER latest AS product_name, first_value(product_price) OVER latest AS product_price,
       supplier_id, min(supplier_name) FILTER (supplier_id NOTNULL) OVER (PARTITION BY supplier_id) AS supplier_name,
       store_id, min(store_name) FILTER (store_id NOTNULL) OVER (PARTITION BY store_id) AS store_name,
       quantity_ordered, (quantity_ordered::DECIMAL(20, 0) * f.product_price)::DECIMAL(20, 2) AS total_sales
FROM facts f
WINDOW latest AS (PARTITION BY product_id ORDER BY f.order_date DESC, order_id DESC, line_no DESC)
