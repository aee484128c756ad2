-- Typed rows of the valid pipe-delimited HTTP request lines.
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
)
SELECT * FROM requests
