-- Distinct valid actions and acting users per day and action.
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
)
SELECT dt, action, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ev GROUP BY dt, action
