-- Members whose last active UTC date up to 2024-04-30 is before 2024-03-31.
WITH per AS (
    SELECT user_id, max(CAST(timezone('UTC', click_time) AS DATE)) AS last_day
    FROM browse_log
    WHERE user_id IS NOT NULL AND click_time IS NOT NULL
      AND CAST(timezone('UTC', click_time) AS DATE) <= DATE '2024-04-30'
    GROUP BY user_id
)
SELECT DATE '2024-04-30' AS dt,
       CAST(count(*) FILTER (WHERE last_day < DATE '2024-03-31') AS BIGINT) AS lost_count
FROM per
