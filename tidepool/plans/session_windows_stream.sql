-- Sessions of each user's on-time actions, a pause of 30 minutes or more opening a new one.
WITH m AS (
    SELECT CAST("timestamp" AS TIMESTAMP) AS sent_at, CASE WHEN json_valid(value) THEN value END AS j
    FROM topic_records WHERE topic = 'user_actions'
), f AS (
    SELECT sent_at,
           CASE WHEN json_type(json_extract(j, '$.user_id')) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(json_extract(j, '$.job_code')) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.job_code') AS BIGINT) END AS job_code,
           try_strptime(coalesce(json_extract_string(j, '$.click_time'), json_extract_string(j, '$.act_time')),
                        '%Y-%m-%dT%H:%M:%S.%gZ') AS act_time,
           lower(trim(json_extract_string(j, '$.action'))) AS action
    FROM m WHERE j IS NOT NULL
), actions AS (
    SELECT DISTINCT user_id, act_time, action, job_code FROM f
    WHERE user_id IS NOT NULL AND job_code IS NOT NULL AND action IN ('click', 'job_collect', 'cv_send', 'cv_upload')
      AND act_time BETWEEN sent_at - INTERVAL 24 HOURS AND sent_at
), opened AS (
    SELECT *, coalesce(act_time - lag(act_time) OVER (PARTITION BY user_id ORDER BY act_time) >= INTERVAL 30 MINUTES, true) AS opens
    FROM actions
), numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY act_time, action, job_code ROWS UNBOUNDED PRECEDING) AS nr
    FROM opened
)
SELECT user_id, min(act_time) AS session_start, max(act_time) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, nr
