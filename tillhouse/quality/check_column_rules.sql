WITH texts AS (SELECT DISTINCT arrival_no, COLUMNS(* EXCLUDE (arrival_no))::VARCHAR FROM ${stream_enrich_feed}),
judged AS (
    SELECT arrival_no, column_name, value,
           CASE WHEN value IS NULL AND (suffix(column_name, '_id')
                     OR column_name IN ('line_no', 'order_date', 'quantity_ordered')) THEN 'missing'
                WHEN suffix(column_name, '_name') AND length(value) > 100 THEN 'too_long'
                WHEN column_name = 'gender' AND length(value) > 10 THEN 'too_long'
                WHEN column_name = 'total_sales' AND abs(try_cast(value AS DECIMAL(20, 2))) > 99999999.99
                     THEN 'overflow' END AS rule
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (arrival_no))))
)
SELECT arrival_no, column_name, rule, CASE WHEN rule = 'too_long' THEN length(value)::INT END AS text_length
FROM judged WHERE rule IS NOT NULL
