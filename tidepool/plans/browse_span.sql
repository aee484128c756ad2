-- Per member: minutes from first to last click (fractions kept) and the number of clicks.
SELECT user_id,
       (epoch_us(max(click_time)) - epoch_us(min(click_time))) / 60000000.0 AS span_minutes,
       CAST(count(*) AS BIGINT) AS steps
FROM browse_log
WHERE user_id IS NOT NULL AND click_time IS NOT NULL
GROUP BY user_id
