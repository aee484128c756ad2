-- One row per member and UTC click date: clicks, first and last click of that date.
SELECT user_id, CAST(timezone('UTC', click_time) AS DATE) AS dt,
       CAST(count(*) AS BIGINT) AS clicks, min(click_time) AS first_click, max(click_time) AS last_click
FROM browse_log
WHERE user_id IS NOT NULL AND click_time IS NOT NULL
GROUP BY 1, 2
