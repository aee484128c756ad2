-- Orders of 2024 per calendar month.
WITH o AS (
    SELECT orderid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
    FROM trade_orders
    WHERE year(timezone('UTC', order_time)) = 2024
    GROUP BY orderid
)
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS order_cnt,
       CAST(coalesce(sum(paymoney), 0) AS DECIMAL(28,2)) AS order_amount
FROM o GROUP BY 1
