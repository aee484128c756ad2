-- Members active only on their first day, that day on or before 2024-04-23 (as of 2024-04-30).
WITH per AS (
    SELECT user_id,
           min(CAST(timezone('UTC', click_time) AS DATE)) AS first_day,
           max(CAST(timezone('UTC', click_time) AS DATE)) AS last_day
    FROM browse_log
    WHERE user_id IS NOT NULL AND click_time IS NOT NULL
      AND CAST(timezone('UTC', click_time) AS DATE) <= DATE '2024-04-30'
    GROUP BY user_id
)
SELECT DATE '2024-04-30' AS dt,
       CAST(count(*) FILTER (WHERE first_day = last_day AND first_day <= DATE '2024-04-23') AS BIGINT) AS silent_count
FROM per
