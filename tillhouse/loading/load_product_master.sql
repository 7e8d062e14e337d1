WITH fields AS (
    SELECT file_no, line_text, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM product_csv WHERE row_no <> 1 AND line_text <> ''
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS id,
           trim(replace(f[3], '$', ''), ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(bare AS DECIMAL(10, 2)) END AS price
    FROM fields
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN id[1] IS NULL OR (f[5] IS NOT NULL AND id[5] IS NULL)
                        OR (f[7] IS NOT NULL AND id[7] IS NULL) THEN 'bad_id'
                   WHEN f[3] IS NOT NULL AND price IS NULL THEN 'bad_price'
                   WHEN greatest(length(f[2]), length(f[4]), length(f[6])) > 250 THEN 'too_long' END AS flaw
    FROM typed
), placed AS (
    SELECT *, flaw IS NULL AND row_number() OVER (PARTITION BY flaw, id[1] ORDER BY file_no, line_text) = 1 AS loads
    FROM judged
)
SELECT id[1] AS product_id, f[2] AS product_name, price AS product_price, f[4] AS supplier_name, id[5] AS store_id,
       f[6] AS store_name, id[7] AS supplier_id, file_no, line_text
FROM placed WHERE loads
UNION ALL BY NAME
SELECT file_no, line_text, coalesce(flaw, 'duplicate_key') AS reason FROM placed WHERE NOT loads
