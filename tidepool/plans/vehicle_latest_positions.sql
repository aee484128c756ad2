-- The message with the latest report time of each plate; ties go to the greatest position, then device.
WITH m AS (
    SELECT string_split(value, ',') AS f FROM topic_records WHERE topic = 'bus_info'
), v AS (
    SELECT f[4] AS plate_num, try_strptime(f[9], '%Y-%m-%d %H:%M:%S') AS reported_at, f[5] AS lglat, f[1] AS deploy_num
    FROM m WHERE len(f) >= 15 AND regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT * FROM v WHERE reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plate_num ORDER BY reported_at DESC, lglat DESC, deploy_num DESC) = 1
