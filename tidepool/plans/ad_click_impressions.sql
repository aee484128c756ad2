-- Clicks and impressions per ad over the valid ad lines.
WITH ad AS (
    SELECT file, line_no,
           regexp_extract(value, '^(\S+) ([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) requestURI:([^?\s]*)\??(\S*)',
                          ['lvl', 'd', 't', 'path', 'q']) AS m
    FROM log_lines
    WHERE starts_with(file, 'ad/')
      AND regexp_matches(value, '^(\S+) ([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) requestURI:')
), ad_p AS (
    SELECT file, line_no, try_strptime(m.d || ' ' || m.t, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE m.path WHEN '/click' THEN 'click' WHEN '/imp' THEN 'impression' END AS kind,
           list_filter(string_split(m.q, '&'), lambda x: split_part(x, '=', 1) = 'adid') AS adids
    FROM ad
), ad_rows AS (
    SELECT file, line_no, ts, kind, TRY_CAST(substr(adids[1], 6) AS BIGINT) AS adid
    FROM ad_p
    WHERE ts IS NOT NULL AND kind IS NOT NULL AND len(adids) > 0
      AND regexp_full_match(substr(adids[1], 6), '[0-9]+') AND substr(adids[1], 5, 1) = '='
)
SELECT adid, CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE kind = 'impression') AS BIGINT) AS impressions
FROM ad_rows GROUP BY adid
