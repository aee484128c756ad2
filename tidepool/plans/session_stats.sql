-- Start, duration in minutes and steps of each session (gap of 30 minutes or more splits).
WITH c AS (
    SELECT * FROM browse_log WHERE user_id IS NOT NULL AND click_time IS NOT NULL
), f AS (
    SELECT *, CASE WHEN lag(click_time) OVER w IS NULL THEN 1
                   WHEN epoch_us(click_time) - epoch_us(lag(click_time) OVER w) >= 1800000000 THEN 1
                   ELSE 0 END AS flag
    FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_time)
), s AS (
    SELECT user_id, click_time, browse_id, device, dt,
           CAST(sum(flag) OVER (PARTITION BY user_id ORDER BY click_time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
    FROM f
)
SELECT user_id, session_no, min(click_time) AS session_start,
       (epoch_us(max(click_time)) - epoch_us(min(click_time))) / 60000000.0 AS duration_minutes,
       CAST(count(*) AS BIGINT) AS steps
FROM s GROUP BY user_id, session_no
