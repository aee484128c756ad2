-- First and last UTC order date of every user pooled, sorted, each paired with the next.
WITH p AS (
    SELECT userid, min(CAST(timezone('UTC', order_time) AS DATE)) AS a, max(CAST(timezone('UTC', order_time) AS DATE)) AS b
    FROM trade_orders GROUP BY userid
), pool AS (
    SELECT a AS d FROM p UNION ALL SELECT b FROM p
)
SELECT d AS seg_date, coalesce(lead(d) OVER (ORDER BY d), d) AS next_date FROM pool
