WITH all_lines AS MATERIALIZED (
    SELECT order_id, order_date, product_id, quantity_ordered, customer_id, line_no FROM ${unnumbered_extended_fact}
), booked AS MATERIALIZED (SELECT table_name AS object_name, row_count AS booked_count FROM ${publish_star_catalog})
FROM (
    WITH order_lines AS (FROM all_lines)
    SELECT object_name, booked_count, row_count,
           CASE WHEN object_name = 'fact_sales' THEN (SELECT coalesce(sum(total_sales), 0) FROM ${named_sales}) END
               AS control_total
    FROM booked JOIN ${publish_star_catalog} ON table_name = object_name
    WHERE object_name <> 'store_quarterly_sales'
    UNION ALL
    SELECT report, NULL, row_count, control_total FROM ${publish_report_pack}
)
