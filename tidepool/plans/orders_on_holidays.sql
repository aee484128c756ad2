-- Orders of 2024 on each listed holiday date (smallest name when a date is listed twice).
WITH o AS (
    SELECT orderid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
    FROM trade_orders
    WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY orderid
), h AS (
    SELECT dt, min(holiday_name) AS holiday_name FROM trade_calendar WHERE day_type = 'holiday' GROUP BY dt
)
SELECT h.dt AS holiday, h.holiday_name, CAST(count(*) AS BIGINT) AS order_cnt,
       CAST(coalesce(sum(paymoney), 0) AS DECIMAL(28,2)) AS order_amount
FROM o JOIN h ON o.order_date = h.dt
GROUP BY 1, 2
