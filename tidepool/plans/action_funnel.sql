-- Members by the furthest step reached, each step at or after the one before.
WITH m AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS j FROM topic_records WHERE topic = 'user_actions'
), f AS (
    SELECT CASE WHEN json_type(json_extract(j, '$.user_id')) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(json_extract(j, '$.job_code')) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.job_code') AS BIGINT) END AS job_code,
           try_strptime(coalesce(json_extract_string(j, '$.click_time'), json_extract_string(j, '$.act_time')),
                        '%Y-%m-%dT%H:%M:%S.%gZ') AS act_time,
           lower(trim(json_extract_string(j, '$.action'))) AS action
    FROM m WHERE j IS NOT NULL
), ev AS (
    SELECT DISTINCT user_id, act_time, action, job_code, CAST(act_time AS DATE) AS dt
    FROM f
    WHERE user_id IS NOT NULL AND job_code IS NOT NULL AND act_time IS NOT NULL
      AND action IN ('click', 'job_collect', 'cv_send', 'cv_upload')
), s1 AS (
    SELECT user_id, min(act_time) AS t FROM ev WHERE action = 'click' GROUP BY user_id
), s2 AS (
    SELECT user_id, min(act_time) AS t FROM ev JOIN s1 USING (user_id) WHERE action = 'job_collect' AND act_time >= s1.t GROUP BY user_id
), s3 AS (
    SELECT user_id, min(act_time) AS t FROM ev JOIN s2 USING (user_id) WHERE action = 'cv_send' AND act_time >= s2.t GROUP BY user_id
)
SELECT 1 AS step_no, 'click' AS action, (SELECT count(*) FROM s1) AS members
UNION ALL SELECT 2, 'job_collect', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'cv_send', (SELECT count(*) FROM s3)
