-- One row per order of 2024: largest non-null amount and latest UTC order date, taken independently.
SELECT orderid, max(paymoney) AS paymoney, max(CAST(timezone('UTC', order_time) AS DATE)) AS order_date
FROM trade_orders
WHERE year(timezone('UTC', order_time)) = 2024
GROUP BY orderid
