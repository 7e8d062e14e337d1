WITH fields AS (
    SELECT file_no, line_text, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){3}') AS well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM customer_csv WHERE row_no <> 1 AND line_text <> ''
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN id IS NULL THEN 'bad_id'
                WHEN length(f[2]) > 250 OR length(f[3]) > 10 THEN 'too_long' END AS flaw
    FROM fields
), placed AS (
    SELECT *, flaw IS NULL AND row_number() OVER (PARTITION BY flaw, id ORDER BY file_no, line_text) = 1 AS loads
    FROM judged
)
SELECT id AS customer_id, f[2] AS customer_name, f[3] AS gender, file_no, line_text FROM placed WHERE loads
UNION ALL BY NAME
SELECT file_no, line_text, coalesce(flaw, 'duplicate_key') AS reason FROM placed WHERE NOT loads
