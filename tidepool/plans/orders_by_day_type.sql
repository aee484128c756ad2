-- Orders of 2024 per day type: the calendar's type if listed, else rest on weekends and workday otherwise.
WITH o AS (
    SELECT orderid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
    FROM trade_orders
    WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY orderid
), c AS (
    SELECT dt, min(day_type) AS day_type FROM trade_calendar GROUP BY dt
)
SELECT coalesce(c.day_type, CASE WHEN isodow(o.order_date) IN (6, 7) THEN 'rest' ELSE 'workday' END) AS day_type,
       CAST(count(*) AS BIGINT) AS order_cnt,
       CAST(coalesce(sum(paymoney), 0) AS DECIMAL(28,2)) AS order_amount
FROM o LEFT JOIN c ON o.order_date = c.dt
GROUP BY 1
