-- Distinct members clicking on each UTC date.
SELECT CAST(timezone('UTC', click_time) AS DATE) AS dt, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM browse_log
WHERE user_id IS NOT NULL AND click_time IS NOT NULL
GROUP BY 1
