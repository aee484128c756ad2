-- Each member's first active UTC date and number of distinct active dates.
SELECT user_id,
       min(CAST(timezone('UTC', click_time) AS DATE)) AS first_day,
       CAST(count(DISTINCT CAST(timezone('UTC', click_time) AS DATE)) AS BIGINT) AS active_days
FROM browse_log
WHERE user_id IS NOT NULL AND click_time IS NOT NULL
GROUP BY user_id
