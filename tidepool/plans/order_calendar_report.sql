-- The 2024 report: quarter, month, week and holiday groups in one table.
WITH o AS (
    SELECT orderid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
    FROM trade_orders
    WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY orderid
), h AS (
    SELECT dt, min(holiday_name) AS holiday_name FROM trade_calendar WHERE day_type = 'holiday' GROUP BY dt
)
SELECT 'season' AS date_type, CAST(quarter(order_date) AS INTEGER) AS season, CAST(NULL AS INTEGER) AS month,
       CAST(NULL AS DATE) AS week, CAST(NULL AS DATE) AS holiday, CAST(count(*) AS BIGINT) AS order_cnt,
       CAST(coalesce(sum(paymoney), 0) AS DECIMAL(28,2)) AS order_amount, 2024 AS dt
FROM o GROUP BY 2
UNION ALL
SELECT 'month', NULL, CAST(month(order_date) AS INTEGER), NULL, NULL, count(*), coalesce(sum(paymoney), 0), 2024
FROM o GROUP BY 3
UNION ALL
SELECT 'week', NULL, NULL, CAST(date_trunc('week', order_date) AS DATE), NULL, count(*), coalesce(sum(paymoney), 0), 2024
FROM o GROUP BY 4
UNION ALL
SELECT 'holiday', NULL, NULL, NULL, o.order_date, count(*), coalesce(sum(paymoney), 0), 2024
FROM o JOIN h ON o.order_date = h.dt GROUP BY 5
