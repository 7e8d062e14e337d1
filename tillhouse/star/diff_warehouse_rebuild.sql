WITH corrected_lines AS MATERIALIZED (SELECT * FROM ${merge_feed_corrections} WHERE time_id IS NOT NULL),
upserted_products AS MATERIALIZED ${upsert_product_master},
cells AS (
    SELECT *, -1 AS side FROM ${star_cells}
    UNION ALL
    SELECT *, 1 FROM (
        WITH order_lines AS (FROM corrected_lines), product_master AS (FROM upserted_products)
        FROM ${star_cells}
    )
), differing AS (
    SELECT table_name, member_id, line_no, name, sum(side) AS sides, coalesce(sum(side * total_sales), 0) AS change
    FROM cells
    GROUP BY table_name, member_id, line_no, name
    HAVING sides <> 0 OR min(cell) <> max(cell)
)
SELECT table_name, member_id, line_no, ['removed', 'changed', 'added'][sides::INT + 2] AS change_type,
       string_agg(name, ',' ORDER BY name) FILTER (sides = 0) AS changed_columns,
       (CASE WHEN table_name = 'fact_sales' THEN change END)::DECIMAL(38, 2) AS revenue_change
FROM differing
GROUP BY table_name, member_id, line_no, sides, change
