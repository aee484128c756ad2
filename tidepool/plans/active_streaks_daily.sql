-- Runs of three or more consecutive active UTC dates per member within 2024-04-24 .. 2024-04-30.
WITH days AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', click_time) AS DATE) AS d
    FROM browse_log
    WHERE user_id IS NOT NULL AND click_time IS NOT NULL
), win AS (
    SELECT * FROM days WHERE d BETWEEN DATE '2024-04-24' AND DATE '2024-04-30'
), grouped AS (
    SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp
    FROM win
)
SELECT user_id, min(d) AS run_start, CAST(count(*) AS INTEGER) AS streak_days, DATE '2024-04-30' AS dt
FROM grouped
GROUP BY user_id, grp
HAVING count(*) >= 3
