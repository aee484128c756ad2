-- Valid IP-range lines as inclusive base-256 ranges with their trimmed city.
WITH r AS (
    SELECT string_split(value, '|') AS f FROM ip_ranges
), r_ok AS (
    SELECT * FROM r
    WHERE len(f) >= 8
      AND regexp_full_match(f[1], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND list_max(list_transform(string_split(f[1], '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
      AND list_max(list_transform(string_split(f[2], '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
), nums AS (
    SELECT list_reduce(list_transform(string_split(f[1], '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS lo,
           list_reduce(list_transform(string_split(f[2], '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS hi,
           nullif(trim(f[8], ' ' || chr(9)), '') AS city
    FROM r_ok
), ranges AS (
    SELECT * FROM nums WHERE lo <= hi
)
SELECT lo, hi, city FROM ranges
