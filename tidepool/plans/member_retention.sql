-- Install-day cohorts: members, and members active again exactly 1, 7 and 30 days after their first day.
WITH d AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', click_time) AS DATE) AS d
    FROM browse_log WHERE user_id IS NOT NULL AND click_time IS NOT NULL
), f AS (
    SELECT user_id, min(d) AS first_day FROM d GROUP BY user_id
), s AS (
    SELECT d.user_id, f.first_day, d.d - f.first_day AS n FROM d JOIN f USING (user_id)
)
SELECT first_day, CAST(count(DISTINCT user_id) AS BIGINT) AS members,
       CAST(count(DISTINCT user_id) FILTER (WHERE n = 1) AS BIGINT) AS retained_1,
       CAST(count(DISTINCT user_id) FILTER (WHERE n = 7) AS BIGINT) AS retained_7,
       CAST(count(DISTINCT user_id) FILTER (WHERE n = 30) AS BIGINT) AS retained_30
FROM s GROUP BY first_day
