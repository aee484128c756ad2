-- Distinct request IPs per city; an IP counts once per range that contains it.
WITH http AS (
    SELECT file, line_no, value, string_split(value, '|') AS f FROM log_lines WHERE starts_with(file, 'http/')
), http_ok AS (
    SELECT *, f[2] AS ip FROM http
    WHERE len(f) >= 7
      AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND TRY_CAST(split_part(f[2], '.', 1) AS INTEGER) <= 255 AND TRY_CAST(split_part(f[2], '.', 2) AS INTEGER) <= 255
      AND TRY_CAST(split_part(f[2], '.', 3) AS INTEGER) <= 255 AND TRY_CAST(split_part(f[2], '.', 4) AS INTEGER) <= 255
), requests AS (
    SELECT file, line_no, f[1] AS request_id, ip,
           CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
             + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) AS ip_num,
           f[3] AS host, f[4] AS path, f[5] AS user_agent, nullif(f[6], '') AS referer, nullif(f[7], '') AS cookie
    FROM http_ok
), r AS (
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
), ips AS (
    SELECT DISTINCT ip_num FROM requests
)
SELECT city, CAST(count(*) AS BIGINT) AS ip_count
FROM ips JOIN ranges ON ips.ip_num BETWEEN ranges.lo AND ranges.hi
WHERE city IS NOT NULL
GROUP BY city
