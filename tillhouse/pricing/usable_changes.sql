SELECT * EXCLUDE (bare) REPLACE (try_cast(bare AS DECIMAL(10, 2)) AS product_price)
FROM (SELECT *, trim(replace(product_price, '$', ''), ' ') AS bare FROM product_staging)
WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
  AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') AND try_cast(bare AS DECIMAL(10, 2)) IS NOT NULL
