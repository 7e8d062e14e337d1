WITH typed AS (
    SELECT file_no, line_text, f,
           [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS number,
           CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND f[2] >= '0001'
                THEN try_cast(f[2][1:10] AS DATE) END AS order_date
    FROM (SELECT *, string_split(line_text, ',') AS f FROM transaction_csv)
    WHERE row_no <> 1 AND line_text <> ''
), judged AS (
    SELECT number[1] AS order_id, order_date, number[3] AS product_id, try_cast(number[4] AS INT) AS quantity_ordered,
           number[5] AS customer_id, number[6] AS time_id, file_no, line_text,
           CASE WHEN len(f) < 6 THEN 'short_line'
                WHEN f[2] <> '' AND order_date IS NULL THEN 'bad_date'
                WHEN (f[1] <> '' AND order_id IS NULL) OR (f[3] <> '' AND product_id IS NULL)
                     OR (f[4] <> '' AND quantity_ordered IS NULL) OR (f[5] <> '' AND customer_id IS NULL)
                     OR (f[6] <> '' AND time_id IS NULL) THEN 'bad_number'
                WHEN '' IN (f[1], f[2], f[4], f[6]) THEN 'missing_value' END AS reason
    FROM typed
)
SELECT * FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT file_no, line_text, reason FROM judged WHERE reason IS NOT NULL
