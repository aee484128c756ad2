-- Number of distinct client IPs over the valid CDN lines.
WITH cdn AS (
    SELECT file, line_no, string_split(value, ' ') AS f FROM log_lines WHERE starts_with(file, 'cdn/')
), cdn_t AS (
    SELECT *, try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') AS ts FROM cdn
    WHERE len(f) >= 12 AND regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), cdn_rows AS (
    SELECT file, line_no, f[1] AS ip, f[2] AS cache_status, ts, regexp_replace(f[6], '^"', '') AS method, f[7] AS url,
           TRY_CAST(f[9] AS INTEGER) AS status, TRY_CAST(f[10] AS BIGINT) AS bytes
    FROM cdn_t WHERE ts IS NOT NULL
)
SELECT CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips FROM cdn_rows
