-- Distinct members with at least one three-day streak in the week ending 2024-04-30.
WITH days AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', click_time) AS DATE) AS d
    FROM browse_log
    WHERE user_id IS NOT NULL AND click_time IS NOT NULL
      AND CAST(timezone('UTC', click_time) AS DATE) BETWEEN DATE '2024-04-24' AND DATE '2024-04-30'
), grouped AS (
    SELECT user_id, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp
    FROM days
), runs AS (
    SELECT user_id FROM grouped GROUP BY user_id, grp HAVING count(*) >= 3
)
SELECT DATE '2024-04-30' AS dt, CAST(count(DISTINCT user_id) AS BIGINT) AS member_count FROM runs
