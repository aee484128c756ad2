-- Runs of three or more consecutive UTC order dates per user.
WITH d AS (
    SELECT DISTINCT userid, CAST(timezone('UTC', order_time) AS DATE) AS d FROM trade_orders
), g AS (
    SELECT userid, d, d - CAST(row_number() OVER (PARTITION BY userid ORDER BY d) AS INTEGER) AS grp FROM d
)
SELECT userid, min(d) AS run_start, CAST(count(*) AS INTEGER) AS run_length
FROM g GROUP BY userid, grp HAVING count(*) >= 3
