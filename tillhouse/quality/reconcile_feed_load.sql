WITH outcomes AS (
    SELECT f.*,
           CASE WHEN row_number() OVER (PARTITION BY arrival_no) > 1 THEN 'redelivered'
                WHEN flaw IS NOT NULL THEN flaw
                WHEN l.order_id IS NOT NULL THEN 'already_booked'
                WHEN arrival_no > min(arrival_no) OVER (PARTITION BY f.order_id, f.line_no, flaw) THEN 'repeated'
                ELSE 'loaded' END AS outcome
    FROM ${screened_feed} f LEFT JOIN order_lines l ON l.order_id = f.order_id AND l.line_no = f.line_no
)
SELECT received_at::DATE AS received_date, outcome, count(*) AS row_count,
       sum(quantity_ordered)::BIGINT AS units, sum(total_sales) AS revenue
FROM outcomes GROUP BY ALL
